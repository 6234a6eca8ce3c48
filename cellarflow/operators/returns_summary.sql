WITH w AS (
  SELECT * FROM current_lines
  WHERE product_code IS NOT NULL AND delivery_date BETWEEN {as_of} - 120 AND {as_of}
),
g AS (
  SELECT product_code,
         count(*) FILTER (WHERE cases_sold < 0) AS return_lines,
         -sum(cases_sold) FILTER (WHERE cases_sold < 0) AS returned_cases,
         coalesce(sum(cases_sold) FILTER (WHERE cases_sold > 0), 0e0) AS sold_cases
  FROM w GROUP BY product_code
)
SELECT product_code, return_lines, returned_cases, sold_cases,
       returned_cases / nullif(sold_cases, 0e0) AS return_ratio
FROM g WHERE return_lines > 0

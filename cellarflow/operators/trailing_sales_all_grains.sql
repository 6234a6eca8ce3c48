WITH counted AS (
  SELECT * FROM current_lines WHERE product_code IS NOT NULL AND cases_sold > 0
),
all_rows AS (
  SELECT 'all' AS grain, product_code, NULL::VARCHAR AS warehouse,
       coalesce(sum(cases_sold) FILTER (WHERE delivery_date BETWEEN {as_of} - 7 AND {as_of}), 0e0) AS t7,
       coalesce(sum(cases_sold) FILTER (WHERE delivery_date BETWEEN {as_of} - 30 AND {as_of}), 0e0) AS t30,
       coalesce(sum(cases_sold) FILTER (WHERE delivery_date BETWEEN {as_of} - 60 AND {as_of}), 0e0) AS t60,
       coalesce(sum(cases_sold) FILTER (WHERE delivery_date BETWEEN {as_of} - 90 AND {as_of}), 0e0) AS t90,
       coalesce(sum(cases_sold) FILTER (WHERE delivery_date BETWEEN {as_of} - 120 AND {as_of}), 0e0) AS t120,
       coalesce(sum(cases_sold) FILTER (WHERE delivery_date BETWEEN CAST(date_trunc('month', {as_of}) AS DATE)
                                                           AND last_day({as_of})), 0e0) AS mtd
FROM counted
GROUP BY product_code
HAVING count(*) FILTER (WHERE delivery_date BETWEEN {as_of} - 120 AND {as_of}) > 0
),
site_rows AS (
  SELECT 'warehouse' AS grain, product_code, warehouse,
       coalesce(sum(cases_sold) FILTER (WHERE delivery_date BETWEEN {as_of} - 7 AND {as_of}), 0e0) AS t7,
       coalesce(sum(cases_sold) FILTER (WHERE delivery_date BETWEEN {as_of} - 30 AND {as_of}), 0e0) AS t30,
       coalesce(sum(cases_sold) FILTER (WHERE delivery_date BETWEEN {as_of} - 60 AND {as_of}), 0e0) AS t60,
       coalesce(sum(cases_sold) FILTER (WHERE delivery_date BETWEEN {as_of} - 90 AND {as_of}), 0e0) AS t90,
       coalesce(sum(cases_sold) FILTER (WHERE delivery_date BETWEEN {as_of} - 120 AND {as_of}), 0e0) AS t120,
       coalesce(sum(cases_sold) FILTER (WHERE delivery_date BETWEEN CAST(date_trunc('month', {as_of}) AS DATE)
                                                           AND last_day({as_of})), 0e0) AS mtd
FROM counted WHERE warehouse IS NOT NULL
GROUP BY product_code, warehouse
HAVING count(*) FILTER (WHERE delivery_date BETWEEN {as_of} - 120 AND {as_of}) > 0
)
SELECT * FROM all_rows UNION ALL SELECT * FROM site_rows

WITH counted AS (
  SELECT * FROM current_lines WHERE product_code IS NOT NULL AND cases_sold > 0
)
SELECT product_code, item_name, NULL::VARCHAR AS warehouse,
       sum(cases_sold) FILTER (WHERE delivery_date BETWEEN {as_of} - 7 AND {as_of}) AS t7,
       sum(cases_sold) FILTER (WHERE delivery_date BETWEEN {as_of} - 30 AND {as_of}) AS t30,
       sum(cases_sold) FILTER (WHERE delivery_date BETWEEN {as_of} - 60 AND {as_of}) AS t60,
       sum(cases_sold) FILTER (WHERE delivery_date BETWEEN {as_of} - 90 AND {as_of}) AS t90,
       sum(cases_sold) FILTER (WHERE delivery_date BETWEEN {as_of} - 120 AND {as_of}) AS t120,
       sum(cases_sold) FILTER (WHERE delivery_date BETWEEN CAST(date_trunc('month', {as_of}) AS DATE)
                                                  AND last_day({as_of})) AS mtd
FROM counted
GROUP BY product_code, item_name
HAVING count(*) FILTER (WHERE delivery_date BETWEEN {as_of} - 120 AND {as_of}
                           OR delivery_date BETWEEN CAST(date_trunc('month', {as_of}) AS DATE) AND last_day({as_of})) > 0
ORDER BY item_name, product_code

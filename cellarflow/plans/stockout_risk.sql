WITH s AS (
  SELECT *, CASE WHEN opening_1 <= 0 THEN 1 WHEN opening_2 <= 0 THEN 2 WHEN opening_3 <= 0 THEN 3
                 WHEN opening_4 <= 0 THEN 4 WHEN opening_5 <= 0 THEN 5 WHEN opening_6 <= 0 THEN 6 END AS k
  FROM report_rows
)
SELECT site, product_id, product_code, CAST(k AS INTEGER) AS stockout_offset,
       CAST(date_trunc('month', {as_of}) + to_months(CAST(k AS INTEGER)) AS DATE) AS stockout_month,
       CASE k WHEN 1 THEN opening_1 WHEN 2 THEN opening_2 WHEN 3 THEN opening_3 WHEN 4 THEN opening_4
              WHEN 5 THEN opening_5 ELSE opening_6 END AS opening_stock,
       months_of_cover
FROM s WHERE k IS NOT NULL

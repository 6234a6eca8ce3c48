SELECT delivery_date, warehouse, product_code, sum(cases_sold) AS cases, count(*) AS lines
FROM current_lines
WHERE product_code IS NOT NULL AND delivery_date IS NOT NULL AND cases_sold > 0
GROUP BY delivery_date, warehouse, product_code

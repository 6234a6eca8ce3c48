SELECT product_id, count(*) AS lines, coalesce(sum(cases_sold), 0e0) AS cases,
       min(delivery_date) AS first_delivery, max(delivery_date) AS last_delivery
FROM current_lines WHERE product_code IS NULL
GROUP BY product_id

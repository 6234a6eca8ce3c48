WITH l AS (SELECT * FROM current_lines WHERE product_code IS NOT NULL),
n AS (SELECT product_code, count(DISTINCT item_name) AS names FROM l GROUP BY product_code HAVING count(DISTINCT item_name) >= 2)
SELECT l.product_code, l.item_name, count(*) AS lines, any_value(n.names) AS names
FROM l JOIN n ON n.product_code = l.product_code
GROUP BY l.product_code, l.item_name

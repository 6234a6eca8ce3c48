WITH unmatched AS (
  SELECT product_family, count(*) AS lines, sum(cases_sold) AS cases, max(delivery_date) AS last_delivery
  FROM managed WHERE product_family NOT IN (SELECT product_family FROM products WHERE product_family IS NOT NULL)
  GROUP BY product_family
),
plain AS (
  SELECT DISTINCT product_family, trim(regexp_replace(strip_accents(lower(product_family)), '\s+', ' ', 'g')) AS name FROM products WHERE product_family IS NOT NULL
),
near AS (
  SELECT u.product_family, p.product_family AS likely_family,
         levenshtein(trim(regexp_replace(strip_accents(lower(u.product_family)), '\s+', ' ', 'g')), p.name) AS edits
  FROM unmatched u CROSS JOIN plain p
),
best AS (
  SELECT product_family, likely_family, edits FROM near WHERE edits <= 2
  QUALIFY row_number() OVER (PARTITION BY product_family ORDER BY edits, likely_family) = 1
)
SELECT u.product_family, u.lines, u.cases, u.last_delivery, b.likely_family, CAST(b.edits AS INTEGER) AS edits
FROM unmatched u LEFT JOIN best b ON b.product_family = u.product_family

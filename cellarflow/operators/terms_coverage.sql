WITH pairs AS (
  SELECT DISTINCT product_family, terms FROM po_lines
  WHERE is_active_product IS TRUE AND warehouse IS DISTINCT FROM 'DSW1' AND status <> 'C' AND total > 0
    AND terms IS DISTINCT FROM '_Refer To Remarks Feild'
),
fam AS (SELECT product_family, count(*) AS products FROM active GROUP BY product_family)
SELECT f.product_family, f.products,
       (SELECT count(*) FROM pairs p WHERE p.product_family = f.product_family AND p.terms IS NOT NULL) AS terms_values,
       EXISTS (SELECT 1 FROM pairs p WHERE p.product_family = f.product_family AND p.terms IS NULL) AS has_null_terms
FROM fam f

WITH cand AS (
  SELECT po_number, product_family, terms FROM po_lines
  WHERE is_active_product IS TRUE AND warehouse IS DISTINCT FROM 'DSW1' AND status <> 'C' AND total > 0
    AND terms IS DISTINCT FROM '_Refer To Remarks Feild'
),
newest AS (SELECT product_family, max(po_number) AS po_number FROM cand GROUP BY product_family)
SELECT n.product_family, n.po_number,
       (SELECT max(c.terms) FROM cand c
        WHERE c.product_family IS NOT DISTINCT FROM n.product_family AND c.po_number = n.po_number) AS terms
FROM newest n

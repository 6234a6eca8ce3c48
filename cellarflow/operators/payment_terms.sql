SELECT DISTINCT product_family, terms
FROM po_lines
WHERE is_active_product IS TRUE AND warehouse IS DISTINCT FROM 'DSW1' AND status <> 'C' AND total > 0
  AND terms IS DISTINCT FROM '_Refer To Remarks Feild'

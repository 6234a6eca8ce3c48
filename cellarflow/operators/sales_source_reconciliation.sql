WITH line_sums AS (
  SELECT CAST(date_trunc('month', l.delivery_date) AS DATE) AS month, l.warehouse, p.product_family, p.size, coalesce(sum(l.cases_sold), 0e0) AS cases
  FROM current_lines l LEFT JOIN typed_products p ON p.product_id = l.product_id
  WHERE l.warehouse IN ('SBC1', 'CAW1', 'ILL1', 'VAW1') AND l.delivery_date IS NOT NULL
  GROUP BY ALL
),
joined AS (
  SELECT coalesce(h.month, l.month) AS month, coalesce(h.warehouse, l.warehouse) AS warehouse,
         CASE WHEN h.month IS NULL THEN l.product_family ELSE h.product_family END AS product_family,
         CASE WHEN h.month IS NULL THEN l.size ELSE h.size END AS size,
         coalesce(h.cases, 0e0) AS history_cases, coalesce(l.cases, 0e0) AS line_cases
  FROM monthly_site h FULL JOIN line_sums l
    ON h.month = l.month AND h.warehouse = l.warehouse
   AND h.product_family IS NOT DISTINCT FROM l.product_family AND h.size IS NOT DISTINCT FROM l.size
)
SELECT *, line_cases - history_cases AS difference FROM joined
WHERE month IN (SELECT month FROM monthly_site) AND month IN (SELECT month FROM line_sums)

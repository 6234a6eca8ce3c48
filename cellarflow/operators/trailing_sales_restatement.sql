WITH known AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY modified_at DESC) AS rn
    FROM invoice_lines WHERE modified_at < CAST({as_of} + 1 AS TIMESTAMP)
  ) WHERE rn = 1 AND NOT is_deleted
),
states AS (
  SELECT 'known' AS state, p.product_code, k.warehouse, k.cases_sold, k.delivery_date
  FROM known k JOIN products p ON p.product_id = k.product_id
  UNION ALL
  SELECT 'now', product_code, warehouse, cases_sold, delivery_date FROM current_lines
),
sums AS (
  SELECT product_code, warehouse,
         coalesce(sum(cases_sold) FILTER (WHERE state = 'known' AND delivery_date BETWEEN {as_of} - 7 AND {as_of}), 0e0) AS t7_known,
         coalesce(sum(cases_sold) FILTER (WHERE state = 'now' AND delivery_date BETWEEN {as_of} - 7 AND {as_of}), 0e0) AS t7_now,
         coalesce(sum(cases_sold) FILTER (WHERE state = 'known' AND delivery_date BETWEEN {as_of} - 30 AND {as_of}), 0e0) AS t30_known,
         coalesce(sum(cases_sold) FILTER (WHERE state = 'now' AND delivery_date BETWEEN {as_of} - 30 AND {as_of}), 0e0) AS t30_now,
         coalesce(sum(cases_sold) FILTER (WHERE state = 'known' AND date_trunc('month', delivery_date) = date_trunc('month', {as_of})), 0e0) AS mtd_known,
         coalesce(sum(cases_sold) FILTER (WHERE state = 'now' AND date_trunc('month', delivery_date) = date_trunc('month', {as_of})), 0e0) AS mtd_now
  FROM states WHERE cases_sold > 0 AND product_code IS NOT NULL AND warehouse IS NOT NULL
  GROUP BY ALL
)
SELECT * FROM sums
WHERE abs(t7_known - t7_now) > 0.005 OR abs(t30_known - t30_now) > 0.005 OR abs(mtd_known - mtd_now) > 0.005

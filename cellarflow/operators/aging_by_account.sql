WITH ar AS (
  SELECT ar_id, account, due_date, balance FROM ar_invoices
  WHERE status = 'O' AND NOT coalesce(dba ILIKE '%sample%', false) AND external_id ILIKE 'fqz%'
    AND due_date IS NOT NULL AND balance IS DISTINCT FROM 0e0
),
ap AS (
  SELECT *, CASE WHEN currency = '$' THEN round_even((total - amount_paid) * 100e0, 0) / 100e0 + 0e0
            ELSE round_even((total - amount_paid) / nullif(doc_rate, 0e0) * 1.22e0 * 100e0, 0) / 100e0 + 0e0 END AS balance
  FROM ap_invoices WHERE status = 'O' AND doc_type = 'IN'
),
po AS (
  SELECT *, CASE WHEN currency = '$' THEN round_even((total - amount_paid) * 100e0, 0) / 100e0 + 0e0
            ELSE round_even((total - amount_paid) / nullif(doc_rate, 0e0) * 1.22e0 * 100e0, 0) / 100e0 + 0e0 END AS balance
  FROM po_lines WHERE status = 'O' AND total > 0
),
entries AS (
  SELECT 'Accounts Receivable' AS type, ar_id AS entry_id, account, due_date, balance FROM ar
  UNION ALL SELECT 'Accounts Payable', ap_id, account, due_date, balance FROM ap
  UNION ALL SELECT 'Purchase Order', po_line_id, account, due_date, balance FROM po
),
buckets AS (
  SELECT type, entry_id, account, due_date,
         CASE WHEN due_date >= CAST(date_trunc('month', {as_of}) - INTERVAL 2 MONTH AS DATE)
              THEN strftime(due_date, '%Y-%m') ELSE '3+ Months Ago' END AS bucket,
         balance
  FROM entries
),
report AS (
  SELECT type, bucket,
         CAST(CASE WHEN bucket = '3+ Months Ago' THEN 0
              ELSE dense_rank() OVER (PARTITION BY type, bucket = '3+ Months Ago' ORDER BY bucket) END AS INTEGER) AS bucket_order,
         coalesce(CAST(sum(CAST(balance AS DECIMAL(18,2))) AS DECIMAL(18,2)), 0) AS balance
  FROM buckets GROUP BY type, bucket
)
SELECT type, account,
       CASE WHEN due_date >= CAST(date_trunc('month', {as_of}) - INTERVAL 3 MONTH AS DATE)
            THEN strftime(due_date, '%Y-%m') ELSE '3+ Months Ago' END AS bucket,
       CAST(sum(CAST(balance AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS balance
FROM entries GROUP BY ALL

WITH m0 AS (SELECT CAST(date_trunc('month', {as_of}) AS DATE) AS m0),
r AS (
  SELECT CASE WHEN next_drop_date < m0 THEN NULL ELSE CAST(date_trunc('month', next_drop_date) AS DATE) END AS bucket_month,
         next_drop_cases, cost_nj
  FROM active, m0
  WHERE next_drop_date IS NOT NULL AND next_drop_date < CAST(m0 + INTERVAL 7 MONTH AS DATE)
)
SELECT bucket_month, count(*) AS products, coalesce(sum(next_drop_cases), 0e0) AS cases,
       sum(next_drop_cases * cost_nj) AS value
FROM r GROUP BY bucket_month

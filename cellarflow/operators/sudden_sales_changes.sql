WITH sold AS (
  SELECT product_code, warehouse, delivery_date, sum(cases_sold) AS cases FROM current_lines
  WHERE cases_sold > 0 AND product_code IS NOT NULL AND warehouse IS NOT NULL AND delivery_date <= {as_of}
  GROUP BY ALL
),
days AS (
  SELECT product_code, warehouse, CAST(unnest(generate_series(CAST(min(delivery_date) AS TIMESTAMP), CAST({as_of} AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS d
  FROM sold GROUP BY product_code, warehouse
),
sums AS (
  SELECT t.product_code, t.warehouse, t.d,
         coalesce(sum(s.cases) FILTER (WHERE s.delivery_date >= t.d - 30), 0e0) AS t30,
         coalesce(sum(s.cases) FILTER (WHERE s.delivery_date < t.d - 30), 0e0) AS b
  FROM days t LEFT JOIN sold s ON s.product_code = t.product_code AND s.warehouse = t.warehouse AND s.delivery_date BETWEEN t.d - 60 AND t.d
  GROUP BY ALL
),
trends AS (SELECT *, round_even((t30 - b) / nullif(b, 0e0) * 10e0, 0) / 10e0 + 0e0 AS trend FROM sums),
kinds AS (SELECT *, CASE WHEN trend >= 0.5 THEN 'growth' WHEN trend <= -0.5 THEN 'decline' END AS direction FROM trends),
runs AS (
  SELECT *, date_diff('day', DATE '2000-01-01', d) - row_number() OVER (PARTITION BY product_code, warehouse, direction ORDER BY d) AS run
  FROM kinds WHERE direction IS NOT NULL
)
SELECT product_code, warehouse, direction, min(d) AS first_day, max(d) AS last_day,
       CASE direction WHEN 'growth' THEN max(trend) ELSE min(trend) END AS peak_trend, max(d) = {as_of} AS ongoing
FROM runs GROUP BY product_code, warehouse, direction, run

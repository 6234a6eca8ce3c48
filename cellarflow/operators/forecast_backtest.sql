WITH m AS (SELECT CAST(date_trunc('month', {as_of}) AS DATE) AS m0),
replays AS (SELECT CAST(m0 + to_months(CAST(k AS INTEGER)) AS DATE) AS p FROM (SELECT m0, unnest(range(-12, 0)) AS k FROM m)),
keys AS (SELECT product_family, size, min(month) AS first_month FROM monthly_global GROUP BY ALL),
pairs AS (SELECT k.product_family, k.size, r.p FROM keys k JOIN replays r ON k.first_month < r.p),
sums AS (
  SELECT pr.product_family, pr.size, pr.p,
    coalesce(sum(g.cases) FILTER (WHERE g.month >= CAST(pr.p - INTERVAL 3 MONTH AS DATE) AND g.month < pr.p), 0e0) AS recent,
    coalesce(sum(g.cases) FILTER (WHERE g.month >= CAST(pr.p - INTERVAL 15 MONTH AS DATE)
                                    AND g.month <= CAST(pr.p - INTERVAL 13 MONTH AS DATE)), 0e0) AS prior,
    coalesce(sum(g.cases) FILTER (WHERE g.month = CAST(pr.p - INTERVAL 12 MONTH AS DATE)), 0e0) AS h12,
    coalesce(sum(g.cases) FILTER (WHERE g.month = pr.p), 0e0) AS actual
  FROM pairs pr LEFT JOIN monthly_global g ON g.product_family = pr.product_family AND g.size = pr.size
  GROUP BY ALL
),
trend AS (
  SELECT *, CASE WHEN prior = 0 THEN NULL
                 ELSE least(1e0, greatest(-1e0, round_even((recent - prior) / prior * 100e0, 0) / 100e0 + 0e0)) END AS yoy_trend
  FROM sums
)
SELECT p AS replay_month, product_family, size, yoy_trend,
       round_even((yoy_trend * h12 + h12) * 100e0, 0) / 100e0 + 0e0 AS forecast, actual,
       round_even((yoy_trend * h12 + h12) * 100e0, 0) / 100e0 + 0e0 - actual AS error
FROM trend

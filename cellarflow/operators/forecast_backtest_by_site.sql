WITH keys AS (SELECT site, product_family, size, min(month) AS first_month FROM site_monthly GROUP BY ALL),
pairs AS (
  SELECT site, product_family, size,
         CAST(unnest(generate_series(CAST(first_month + INTERVAL 1 MONTH AS TIMESTAMP),
                                     CAST(date_trunc('month', {as_of}) - INTERVAL 1 MONTH AS TIMESTAMP), INTERVAL 1 MONTH)) AS DATE) AS p
  FROM keys
),
sums AS (
  SELECT pr.site, pr.product_family, pr.size, pr.p,
    coalesce(sum(g.cases) FILTER (WHERE g.month >= CAST(pr.p - INTERVAL 3 MONTH AS DATE) AND g.month < pr.p), 0e0) AS recent,
    coalesce(sum(g.cases) FILTER (WHERE g.month >= CAST(pr.p - INTERVAL 15 MONTH AS DATE)
                                    AND g.month <= CAST(pr.p - INTERVAL 13 MONTH AS DATE)), 0e0) AS prior,
    coalesce(sum(g.cases) FILTER (WHERE g.month = CAST(pr.p - INTERVAL 12 MONTH AS DATE)), 0e0) AS h12,
    coalesce(sum(g.cases) FILTER (WHERE g.month = pr.p), 0e0) AS actual
  FROM pairs pr LEFT JOIN site_monthly g USING (site, product_family, size)
  GROUP BY ALL
),
sold AS (
  SELECT 'Global' AS site, product_family, size, delivery_date, cases_sold FROM managed WHERE cases_sold > 0
  UNION ALL
  SELECT CASE warehouse WHEN 'SBC1' THEN 'NJ' WHEN 'CAW1' THEN 'CA' WHEN 'ILL1' THEN 'IL' ELSE 'VA' END,
         product_family, size, delivery_date, cases_sold
  FROM managed WHERE cases_sold > 0 AND warehouse IN ('SBC1', 'CAW1', 'ILL1', 'VAW1')
),
last_30 AS (
  SELECT pr.site, pr.product_family, pr.size, pr.p, sum(s.cases_sold) AS cases
  FROM pairs pr JOIN sold s ON s.site = pr.site AND s.product_family = pr.product_family AND s.size = pr.size
   AND s.delivery_date BETWEEN pr.p - 30 AND pr.p - 1
  GROUP BY ALL
),
trend AS (
  SELECT s.*, coalesce(l.cases, 0e0) AS fallback,
         CASE WHEN prior = 0 THEN NULL
              ELSE least(1e0, greatest(-1e0, round_even((recent - prior) / prior * 100e0, 0) / 100e0 + 0e0)) END AS yoy_trend
  FROM sums s LEFT JOIN last_30 l USING (site, product_family, size, p)
),
scored AS (
  SELECT *, CASE WHEN yoy_trend IS NULL THEN fallback
                 ELSE round_even((yoy_trend * h12 + h12) * 100e0, 0) / 100e0 + 0e0 END AS forecast
  FROM trend
)
SELECT p AS replay_month, site, product_family, size,
       CASE WHEN yoy_trend IS NULL THEN 'fallback' ELSE 'seasonal' END AS method,
       yoy_trend, forecast, actual, forecast - actual AS error
FROM scored

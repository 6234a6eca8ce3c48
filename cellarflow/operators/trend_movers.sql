WITH t AS (SELECT * FROM report_rows WHERE trend_30d IS NOT NULL),
ranked AS (
  SELECT site, 'up' AS direction,
         CAST(row_number() OVER (PARTITION BY site ORDER BY trend_30d DESC, product_code, product_id) AS INTEGER) AS rank,
         product_id, product_code, trend_30d, t30 FROM t
  UNION ALL
  SELECT site, 'down',
         CAST(row_number() OVER (PARTITION BY site ORDER BY trend_30d ASC, product_code, product_id) AS INTEGER),
         product_id, product_code, trend_30d, t30 FROM t
)
SELECT * FROM ranked WHERE rank <= 10

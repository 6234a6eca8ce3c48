WITH rows AS (
  SELECT 'Global' AS site, country, on_hand_total AS on_hand, inv_value_total AS inv_value FROM active
  UNION ALL SELECT 'NJ', country, on_hand_nj, inv_value_nj FROM active
    WHERE coalesce(on_hand_nj > 0, false) OR coalesce(on_order_nj > 0, false)
  UNION ALL SELECT 'CA', country, on_hand_ca, inv_value_ca FROM active
    WHERE coalesce(on_hand_ca > 0, false) OR coalesce(on_order_ca > 0, false)
  UNION ALL SELECT 'IL', country, on_hand_il, inv_value_il FROM active WHERE on_hand_il > 0
  UNION ALL SELECT 'VA', country, on_hand_va, inv_value_va FROM active WHERE on_hand_va > 0
)
SELECT site, country, count(*) AS products, coalesce(sum(on_hand), 0e0) AS on_hand,
       coalesce(CAST(sum(CAST(inv_value AS DECIMAL(18,2))) AS DECIMAL(18,2)), 0) AS inv_value
FROM rows GROUP BY site, country

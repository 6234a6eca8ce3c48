SELECT 'Global' AS site, product_id, product_code, cost_nj AS item_cost, on_hand_total AS on_hand,
       committed_total AS committed, on_hand_total - committed_total AS available, inv_value_total AS inv_value,
       on_order_nj AS on_order
FROM active
UNION ALL
SELECT 'NJ', product_id, product_code, cost_nj, on_hand_nj, committed_nj, available_nj, inv_value_nj, on_order_nj
FROM active WHERE coalesce(on_hand_nj > 0, false) OR coalesce(on_order_nj > 0, false)
UNION ALL
SELECT 'CA', product_id, product_code, cost_ca, on_hand_ca, committed_ca, available_ca, inv_value_ca, on_order_ca
FROM active WHERE coalesce(on_hand_ca > 0, false) OR coalesce(on_order_ca > 0, false)
UNION ALL
SELECT 'IL', product_id, product_code, cost_il, on_hand_il, committed_il, available_il, inv_value_il, NULL::DOUBLE
FROM active WHERE on_hand_il > 0
UNION ALL
SELECT 'VA', product_id, product_code, cost_va, on_hand_va, committed_va, available_va, inv_value_va, NULL::DOUBLE
FROM active WHERE on_hand_va > 0

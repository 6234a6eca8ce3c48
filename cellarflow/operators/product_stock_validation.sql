WITH p AS (
  SELECT *, count(*) OVER (PARTITION BY product_code) AS code_records FROM typed_products
),
checks AS (
  SELECT product_id, product_code, 'total_on_hand' AS "check",
         on_hand_nj + on_hand_ca + on_hand_il + on_hand_va AS expected, on_hand_total AS actual FROM p
  UNION ALL
  SELECT product_id, product_code, 'total_committed',
         committed_nj + committed_ca + committed_il + committed_va, committed_total FROM p
  UNION ALL SELECT product_id, product_code, 'available_nj', on_hand_nj - committed_nj, available_nj FROM p
  UNION ALL SELECT product_id, product_code, 'available_ca', on_hand_ca - committed_ca, available_ca FROM p
  UNION ALL SELECT product_id, product_code, 'available_il', on_hand_il - committed_il, available_il FROM p
  UNION ALL SELECT product_id, product_code, 'available_va', on_hand_va - committed_va, available_va FROM p
)
SELECT product_id, product_code, "check", expected, actual FROM checks WHERE abs(expected - actual) > 0.005
UNION ALL
SELECT product_id, product_code, 'negative_on_hand', NULL::DOUBLE, NULL::DOUBLE FROM p
WHERE on_hand_nj < 0 OR on_hand_ca < 0 OR on_hand_il < 0 OR on_hand_va < 0 OR on_hand_total < 0
UNION ALL
SELECT product_id, product_code, 'duplicate_code', NULL::DOUBLE, NULL::DOUBLE FROM p WHERE code_records > 1

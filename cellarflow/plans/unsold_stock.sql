SELECT site, product_id, product_code, description, on_hand, inv_value
FROM report_rows WHERE on_hand > 0 AND t120 IS NULL

-- receipts: calendar
SELECT site, product_id, product_code, opening_1, opening_2, opening_3, opening_4, opening_5, opening_6
FROM report_rows WHERE site IN ('Global', 'NJ')

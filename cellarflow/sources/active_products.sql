SELECT * FROM active ORDER BY description ASC NULLS LAST, product_id

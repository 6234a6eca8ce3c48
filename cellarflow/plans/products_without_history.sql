SELECT site, product_id, product_code, product_family, size FROM report_rows r
WHERE NOT EXISTS (SELECT 1 FROM hist_keys h WHERE h.site = r.site AND h.product_family = r.product_family AND h.size = r.size)

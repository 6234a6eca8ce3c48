SELECT site, product_family, size, CAST("offset" AS INTEGER) AS "offset", month, cases FROM hist_offsets

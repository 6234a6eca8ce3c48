SELECT site, product_id, product_code, available, t30, months_of_cover FROM report_rows

SELECT site, product_id, product_code, mtd, current_month_forecast, remaining FROM report_rows

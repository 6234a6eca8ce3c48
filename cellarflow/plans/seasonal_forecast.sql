SELECT site, product_id, product_code, yoy_trend, forecast_1, forecast_2, forecast_3, forecast_4, forecast_5, forecast_6
FROM report_rows

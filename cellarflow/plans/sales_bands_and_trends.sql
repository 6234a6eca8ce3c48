SELECT site, product_id, product_code, t7, t30, t60, t90, t120, mtd, band_120_90, band_90_60, band_60_30,
       trend_30d, trend_7d
FROM report_rows

WITH pairs AS (
  SELECT DISTINCT product_family, terms FROM po_lines
  WHERE is_active_product IS TRUE AND warehouse IS DISTINCT FROM 'DSW1' AND status <> 'C' AND total > 0
    AND terms IS DISTINCT FROM '_Refer To Remarks Feild'
),
termed AS (
  SELECT r.*, p.terms FROM report_rows r LEFT JOIN pairs p ON r.site = 'Global' AND p.product_family = r.product_family
)
SELECT site, product_id, product_code, description, vintage, country, size, units_per_case, item_cost, on_hand,
       committed, available, inv_value, on_order, next_drop_cases, next_drop_date, p_on_hand_nj AS on_hand_nj,
       p_on_hand_ca AS on_hand_ca, hist_m13, hist_m12, hist_m11, hist_m10, band_120_90, band_90_60, band_60_30,
       t30, t7, mtd, yoy_trend, trend_30d, trend_7d, months_of_cover, current_month_forecast, forecast_1, forecast_2,
       forecast_3, forecast_4, forecast_5, forecast_6, opening_1, opening_2, opening_3, opening_4, opening_5,
       opening_6, terms
FROM termed
ORDER BY site, description NULLS LAST, product_id, terms NULLS LAST

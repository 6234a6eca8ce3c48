SELECT line_id, 'delivery_date' AS field, delivery_date AS raw_value FROM hist_parsed WHERE date_v IS NULL
UNION ALL
SELECT line_id, 'size', size FROM hist_parsed WHERE size_v IS NULL
UNION ALL
SELECT line_id, 'cases_sold', cases_sold FROM hist_parsed WHERE cases_v IS NULL

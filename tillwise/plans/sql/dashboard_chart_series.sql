-- with: loyal, weekdays, target_shelf, forecasts
SELECT 'loyal' AS chart, 'ticket' AS series, rank_no AS point_no, customer_id::TEXT AS label,
    ticket::DOUBLE AS amount, false AS highlight
FROM loyal
UNION ALL
SELECT 'weekday', 'mean_revenue', rank_no, weekday_name, mean_revenue, rank_no = 1 FROM weekdays
UNION ALL
SELECT 'similar', 'similarity', rank_no, product_name, similarity, rank_no = 1 FROM target_shelf
UNION ALL
SELECT 'forecast', unnest(['forecast', 'actual']), month(sale_month)::INT,
    strftime(sale_month, '%Y-%m'), unnest([forecast, actual]), false
FROM forecasts
JOIN target_name USING (product_name)

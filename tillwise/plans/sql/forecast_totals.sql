-- with: forecast_scores
SELECT product_name, forecast_total, actual_total FROM forecast_scores

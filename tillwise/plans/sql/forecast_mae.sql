-- with: forecast_scores
SELECT product_name, mae FROM forecast_scores

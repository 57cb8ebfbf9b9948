-- with: forecast_scores
SELECT * FROM forecasts JOIN forecast_scores USING (product_name)

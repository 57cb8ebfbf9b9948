-- with: forecasts
SELECT * FROM forecasts

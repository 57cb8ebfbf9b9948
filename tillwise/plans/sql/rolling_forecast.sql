-- with: forecasts
SELECT product_name, sale_month, forecast FROM forecasts

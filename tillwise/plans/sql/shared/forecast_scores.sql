-- with: forecasts
SELECT product_name, avg(abs_error) AS mae, round(sum(forecast))::BIGINT AS forecast_total,
    (sum(actual) FILTER (forecast IS NOT NULL))::BIGINT AS actual_total
FROM forecasts
GROUP BY ALL

-- with: forecasts
SELECT product_name, count(*)::INT AS months_scored, avg(forecast - actual) AS mean_error,
    (count(*) FILTER (forecast < actual))::INT AS months_under,
    sum(actual) - sum(forecast) AS shortfall,
    100 * shortfall / nullif(sum(actual), 0) AS shortfall_percent,
    sum(abs_error) / nullif(sum(actual), 0) AS relative_mae
FROM forecasts
WHERE forecast IS NOT NULL
GROUP BY product_name

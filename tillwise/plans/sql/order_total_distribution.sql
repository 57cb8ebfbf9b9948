WITH scoped AS (
    SELECT 'channel' AS scope, channel, total FROM sales_orders
    UNION ALL SELECT 'all', 'all', total FROM sales_orders
)
SELECT scope, channel, count(*) AS order_count, min(total) AS min_total, max(total) AS max_total,
    avg(total) AS mean_total, stddev_samp(total) AS stddev_total,
    quantile_cont(total::DOUBLE, 0.5) AS median_total,
    quantile_cont(total::DOUBLE, 0.95) AS p95_total,
    quantile_cont(total::DOUBLE, 0.99) AS p99_total
FROM scoped
GROUP BY ALL

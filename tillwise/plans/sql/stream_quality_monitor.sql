-- with: valid_feed
SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS row_count,
    count(*) - count(DISTINCT feed_id) AS repeated_rows,
    count(DISTINCT feed_id) FILTER (feed_id NOT IN (SELECT feed_id FROM valid_feed)) AS incomplete,
    count(DISTINCT feed_id) FILTER (total < 0) AS negative_totals,
    count(DISTINCT feed_id) FILTER (created_at > received_at) AS future_dated,
    count(DISTINCT feed_id) FILTER (received_at > updated_at + INTERVAL 24 HOUR) AS late
FROM order_feed
GROUP BY hour_start

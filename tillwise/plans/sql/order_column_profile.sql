WITH feed AS (SELECT * EXCLUDE (feed_id, received_at) FROM order_feed),
counts AS (
    UNPIVOT (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM feed)
    ON COLUMNS(*) INTO NAME column_name VALUE n
),
amounts AS (
    SELECT column_name, count(*) FILTER (amount < 0) AS negatives, min(amount) AS min_amount,
        max(amount) AS max_amount, avg(amount) AS mean_amount
    FROM (UNPIVOT feed ON subtotal, discount_amount, total INTO NAME column_name VALUE amount)
    GROUP BY ALL
)
SELECT column_name, n[1] AS row_count, n[1] - n[2] AS null_count, n[3] AS distinct_count,
    if(column_name IN ('subtotal', 'discount_amount', 'total'), coalesce(negatives, 0), NULL)
        AS negative_count,
    min_amount, max_amount, mean_amount
FROM counts
LEFT JOIN amounts USING (column_name)

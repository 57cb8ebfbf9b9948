WITH ordered AS (
    SELECT id AS order_id, lag(id) OVER alike AS previous_order_id, customer_id, total,
        epoch_us(placed_at) - epoch_us(lag(placed_at) OVER alike) AS gap
    FROM sales_orders
    WINDOW alike AS (PARTITION BY customer_id, location_id, channel, total ORDER BY placed_at, id)
)
SELECT * EXCLUDE (gap), gap // 1000000 AS gap_seconds FROM ordered WHERE gap <= 300000000

WITH fences AS (
    SELECT q[1] - 1.5 * (q[2] - q[1]) AS low, q[2] + 1.5 * (q[2] - q[1]) AS high
    FROM (SELECT quantile_cont(total::DECIMAL(24, 8), [0.25, 0.75]) AS q FROM sales_orders)
)
SELECT id AS order_id, total, if(total < low, 'low', 'high') AS side,
    if(total < low, low, high)::DOUBLE AS fence
FROM sales_orders
JOIN fences ON total < low OR total > high

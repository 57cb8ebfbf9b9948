-- with: lines
SELECT customer_id, product_id, min(placed_at) AS first_placed, min(created_at) AS first_entered
FROM lines
GROUP BY ALL

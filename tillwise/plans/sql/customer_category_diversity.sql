-- with: metrics
SELECT customer_id, category_count FROM metrics

-- with: purchases
SELECT count(*) AS pair_count, count(DISTINCT customer_id) AS customer_count,
    count(DISTINCT product_id) AS product_count,
    pair_count / nullif(customer_count * product_count, 0) AS density
FROM purchases

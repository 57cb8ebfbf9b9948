-- with: similarities
WITH stored AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS common
    FROM purchases a
    JOIN purchases b ON a.customer_id = b.customer_id AND a.product_id < b.product_id
    WHERE a.first_entered < '2026-07-01' AND b.first_entered < '2026-07-01'
    GROUP BY ALL
)
SELECT product_a, product_b, coalesce(common, 0) AS common_before, common_buyers AS common_after,
    similarity
FROM similarities
LEFT JOIN stored USING (product_a, product_b)
WHERE product_a < product_b AND common_buyers > coalesce(common, 0)

-- with: similarities
WITH RECURSIVE links AS (
    SELECT product_a, product_b
    FROM similarities
    WHERE common_buyers >= 3 AND 16 * common_buyers * common_buyers >= buyers_a * buyers_b
),
reach(origin, product_id) AS (
    SELECT product_id, product_id FROM sold
    UNION SELECT origin, product_b FROM reach JOIN links ON product_a = product_id
    WHERE origin < product_b
)
SELECT product_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reach
GROUP BY product_id

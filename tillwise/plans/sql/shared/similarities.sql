-- with: sold
SELECT product_a, product_b, a.buyer_count AS buyers_a, b.buyer_count AS buyers_b, common_buyers,
    common_buyers / sqrt(buyers_a * buyers_b) AS similarity
FROM (
    SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS common_buyers
    FROM purchases x
    JOIN purchases y ON x.customer_id = y.customer_id AND x.product_id <> y.product_id
    GROUP BY ALL
)
JOIN sold a ON a.product_id = product_a
JOIN sold b ON b.product_id = product_b

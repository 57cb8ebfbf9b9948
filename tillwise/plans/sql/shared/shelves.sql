-- with: similarities
SELECT a.product_id,
    row_number() OVER (
        PARTITION BY a.product_id
        ORDER BY coalesce(common_buyers * common_buyers / buyers_b, 0) DESC, b.product_id
    )::INT AS rank_no,
    b.product_id AS similar_id, b.product_name AS similar_name,
    coalesce(similarity, 0) AS similarity
FROM sold a
JOIN sold b ON a.product_id <> b.product_id
LEFT JOIN similarities ON product_a = a.product_id AND product_b = b.product_id
QUALIFY rank_no <= 5

-- with: sold
SELECT p.id AS product_id,
    row_number() OVER (
        PARTITION BY p.id ORDER BY p.brand_id = s.brand_id DESC, buyer_count DESC, s.product_id
    )::INT AS rank_no,
    s.product_id AS recommended_id, p.brand_id = s.brand_id AS same_brand, buyer_count
FROM products p
JOIN sold s USING (category_id)
WHERE p.id NOT IN (SELECT product_id FROM sold)
QUALIFY rank_no <= 5

-- with: sold
SELECT name AS product_name,
    first(product_id ORDER BY buyer_count DESC NULLS LAST, product_id) AS product_id,
    coalesce(max(buyer_count), 0) AS buyer_count, count(product_id) AS sold_namesakes,
    count(product_id) > 1 AS ambiguous
FROM products
LEFT JOIN sold ON product_id = id
GROUP BY name

-- with: purchases
SELECT product_id, name AS product_name, category_id, brand_id, count(*) AS buyer_count
FROM purchases
JOIN products ON id = product_id
GROUP BY ALL

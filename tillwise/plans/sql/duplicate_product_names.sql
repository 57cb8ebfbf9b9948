SELECT name AS product_name, count(*) AS product_count, list(id ORDER BY id) AS product_ids,
    count(DISTINCT category_id) AS category_count
FROM products
GROUP BY name
HAVING count(*) > 1

-- with: baskets
WITH RECURSIVE subsets(order_id, product_ids) AS (
    SELECT order_id, [product_id] FROM baskets
    UNION ALL
    SELECT order_id, list_append(product_ids, product_id)
    FROM subsets
    JOIN baskets USING (order_id)
    WHERE len(product_ids) < 4 AND product_id > product_ids[-1]
)
SELECT product_ids, len(product_ids)::INT AS bundle_size, count(*) AS basket_count
FROM subsets
WHERE len(product_ids) > 1
GROUP BY product_ids
HAVING count(*) >= 10

-- with: sold
SELECT customer_id, product_ids, [list_contains(product_ids, id)::INT FOR id IN top] AS top_flags
FROM (SELECT customer_id, list_sort(list(product_id)) AS product_ids FROM purchases GROUP BY ALL),
    (SELECT list(product_id ORDER BY buyer_count DESC, product_id)[:10] AS top FROM sold)

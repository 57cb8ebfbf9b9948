-- with: lines, spending
WITH firsts AS (SELECT customer_id, category_id, min(placed_at) AS first_at FROM lines GROUP BY ALL)
SELECT spending.*, count(category_id) AS category_count,
    list(first_at ORDER BY first_at)[13] AS qualified_at
FROM spending
LEFT JOIN firsts USING (customer_id)
GROUP BY ALL

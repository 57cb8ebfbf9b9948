-- with: lines, spending
SELECT *
FROM spending
JOIN (SELECT customer_id, count(DISTINCT category_id) AS category_count FROM lines GROUP BY ALL)
    USING (customer_id)

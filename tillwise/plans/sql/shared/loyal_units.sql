-- with: loyal
SELECT category_id, c.name AS category_name, sum(quantity)::BIGINT AS units
FROM lines
JOIN loyal USING (customer_id)
JOIN categories c ON c.id = category_id
GROUP BY ALL

-- with: loyal
WITH mixes AS (SELECT customer_id, category_id, sum(quantity) AS units FROM lines GROUP BY ALL),
model AS (
    SELECT category_id, sum(units) AS weight FROM mixes JOIN loyal USING (customer_id) GROUP BY ALL
)
SELECT customer_id, count(*) AS category_count,
    sum(units * coalesce(weight, 0))
        / nullif(sqrt(sum(units * units) * (SELECT sum(weight * weight) FROM model)), 0) AS likeness
FROM mixes
LEFT JOIN model USING (category_id)
WHERE customer_id NOT IN (SELECT customer_id FROM loyal)
GROUP BY customer_id

-- with: lines
WITH activity AS (
    SELECT id AS product_id, name AS product_name, brand_id, p.category_id,
        count(DISTINCT product_variant_id) AS variants_sold, count(item_id) AS line_count,
        coalesce(sum(quantity), 0)::BIGINT AS units,
        min(placed_at) AS first_sale, max(placed_at) AS last_sale
    FROM products p
    LEFT JOIN lines ON lines.product_id = id
    WHERE name IN (SELECT name FROM products GROUP BY name HAVING count(*) > 1)
    GROUP BY id, name, brand_id, p.category_id
)
SELECT *, EXISTS (
    FROM activity b
    WHERE b.product_name = a.product_name AND b.product_id <> a.product_id
        AND b.first_sale <= a.last_sale AND a.first_sale <= b.last_sale
) AS coexists
FROM activity a

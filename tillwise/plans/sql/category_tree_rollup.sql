-- with: lines
WITH RECURSIVE family(head, name, member) AS (
    SELECT id, name, id FROM categories
    UNION SELECT head, family.name, id FROM family JOIN categories ON parent_category_id = member
)
SELECT head AS category_id, name AS category_name, count(DISTINCT member) AS family_size,
    coalesce(sum(quantity), 0)::BIGINT AS units,
    coalesce(sum(line_total), 0)::DECIMAL(28, 4) AS line_revenue,
    count(DISTINCT customer_id) AS buyer_count
FROM family
LEFT JOIN lines ON lines.category_id = member
GROUP BY head, name

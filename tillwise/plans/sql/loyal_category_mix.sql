-- with: loyal_units
WITH everybody AS (
    SELECT category_id, sum(quantity)::BIGINT AS all_units
    FROM lines
    WHERE category_id IN (SELECT id FROM categories)
    GROUP BY ALL
)
SELECT category_id, category_name, units AS loyal_units, all_units,
    units / nullif(sum(units) OVER (), 0) AS loyal_share,
    all_units / (SELECT nullif(sum(all_units), 0) FROM everybody) AS all_share
FROM loyal_units
JOIN everybody USING (category_id)

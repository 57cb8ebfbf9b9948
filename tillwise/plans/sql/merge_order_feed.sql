-- with: best_versions
WITH changes AS (
    SELECT b.* EXCLUDE (feed_id, version_count), if(o.id IS NULL, 'inserted', 'updated') AS outcome
    FROM best_versions b
    LEFT JOIN sales_orders o ON o.id = b.id
    WHERE o.id IS NULL OR b.updated_at > o.updated_at
)
SELECT * FROM changes
UNION ALL
SELECT *, 'kept' FROM sales_orders ANTI JOIN changes USING (id)

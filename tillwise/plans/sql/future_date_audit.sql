WITH audited(table_name, column_name) AS (
    SELECT 'sales_orders', unnest(['placed_at', 'created_at', 'updated_at'])
    UNION ALL SELECT 'payments', unnest(['paid_at', 'created_at', 'updated_at'])
    UNION ALL SELECT 'stock_movements', unnest(['occurred_at', 'created_at'])
),
moments AS (
    FROM (
        SELECT 'sales_orders' AS table_name, * FROM sales_orders
        UNION ALL BY NAME SELECT 'payments' AS table_name, * FROM payments
        UNION ALL BY NAME SELECT 'stock_movements' AS table_name, * FROM stock_movements
    ) UNPIVOT INCLUDE NULLS (
        moment FOR column_name IN (placed_at, paid_at, occurred_at, created_at, updated_at)
    )
)
SELECT table_name, column_name, count(id) - count(moment) AS null_count, min(moment) AS earliest,
    max(moment) AS latest, count(*) FILTER (moment::DATE > '2026-08-11') AS future_count
FROM audited
LEFT JOIN moments USING (table_name, column_name)
GROUP BY ALL

WITH counted(table_name, row_count) AS (
    SELECT 'sales_orders', count(*) FROM sales_orders
    UNION ALL SELECT 'order_items', count(*) FROM order_items
    UNION ALL SELECT 'product_variants', count(*) FROM product_variants
    UNION ALL SELECT 'products', count(*) FROM products
    UNION ALL SELECT 'categories', count(*) FROM categories
    UNION ALL SELECT 'customers', count(*) FROM customers
    UNION ALL SELECT 'payments', count(*) FROM payments
    UNION ALL SELECT 'stock_movements', count(*) FROM stock_movements
    UNION ALL SELECT 'stock_levels', count(*) FROM stock_levels
)
SELECT table_name, row_count, count(*)::INT AS column_count
FROM counted
JOIN information_schema.columns USING (table_name)
GROUP BY ALL
UNION ALL
SELECT 'core_total', sum(row_count)::BIGINT, NULL
FROM counted
WHERE table_name IN ('customers', 'sales_orders', 'order_items', 'payments')

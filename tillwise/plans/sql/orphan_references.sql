WITH links(child_table, child_column, parent_table) AS (
    VALUES ('sales_orders', 'customer_id', 'customers'),
        ('order_items', 'order_id', 'sales_orders'),
        ('payments', 'order_id', 'sales_orders'),
        ('order_items', 'product_variant_id', 'product_variants'),
        ('stock_movements', 'product_variant_id', 'product_variants'),
        ('stock_levels', 'product_variant_id', 'product_variants'),
        ('product_variants', 'product_id', 'products'),
        ('products', 'category_id', 'categories')
),
children(child_table, child_column, key) AS (
    SELECT 'sales_orders', 'customer_id', customer_id FROM sales_orders
    UNION ALL SELECT 'order_items', 'order_id', order_id FROM order_items
    UNION ALL SELECT 'payments', 'order_id', order_id FROM payments
    UNION ALL SELECT 'order_items', 'product_variant_id', product_variant_id FROM order_items
    UNION ALL SELECT 'stock_movements', 'product_variant_id', product_variant_id
        FROM stock_movements
    UNION ALL SELECT 'stock_levels', 'product_variant_id', product_variant_id FROM stock_levels
    UNION ALL SELECT 'product_variants', 'product_id', product_id FROM product_variants
    UNION ALL SELECT 'products', 'category_id', category_id FROM products
),
parents(parent_table, key) AS (
    SELECT 'customers', id FROM customers
    UNION ALL SELECT 'sales_orders', id FROM sales_orders
    UNION ALL SELECT 'product_variants', id FROM product_variants
    UNION ALL SELECT 'products', id FROM products
    UNION ALL SELECT 'categories', id FROM categories
),
matched AS (
    SELECT child_table, child_column, parent_table, c.key AS child, p.key AS parent
    FROM (FROM links NATURAL JOIN children) c
    NATURAL FULL JOIN (FROM links NATURAL JOIN parents) p
)
SELECT links.*, count(child) AS child_rows, count(child) FILTER (parent IS NULL) AS orphan_rows,
    count(DISTINCT child) FILTER (parent IS NULL) AS orphan_keys,
    count(parent) FILTER (child IS NULL) AS unused_parents
FROM links
NATURAL LEFT JOIN matched
GROUP BY ALL

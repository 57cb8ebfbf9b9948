SELECT i.id AS item_id, i.order_id, i.product_variant_id, i.quantity, i.line_total,
    o.customer_id, o.channel, o.placed_at, o.created_at,
    date_trunc('month', o.placed_at)::DATE AS sale_month,
    p.id AS product_id, p.name AS product_name, p.category_id
FROM order_items i
JOIN sales_orders o ON o.id = i.order_id
JOIN product_variants v ON v.id = i.product_variant_id
JOIN products p ON p.id = v.product_id

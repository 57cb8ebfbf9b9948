WITH checks(order_id, check_name, stated, computed) AS (
    SELECT id, 'items', subtotal, (SELECT sum(line_total) FROM order_items WHERE order_id = o.id)
    FROM sales_orders o
    UNION ALL
    SELECT id, 'total', total, subtotal - discount_amount FROM sales_orders
    UNION ALL
    SELECT id, 'payments', total,
        (SELECT sum(amount) FROM payments p WHERE order_id = o.id AND p.status = 'paid')
    FROM sales_orders o
    WHERE status = 'paid'
)
SELECT * REPLACE (coalesce(computed, 0)::DECIMAL(28, 4) AS computed)
FROM checks
WHERE stated <> coalesce(computed, 0)

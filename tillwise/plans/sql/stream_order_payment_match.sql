SELECT o.id AS order_id, count(p.id) AS payment_count,
    coalesce(sum(amount), 0)::DECIMAL(28, 4) AS paid_amount, max(paid_at) AS last_paid_at,
    paid_amount >= total AS settled
FROM sales_orders o
LEFT JOIN (FROM payments WHERE status = 'paid') p
    ON p.order_id = o.id AND paid_at BETWEEN placed_at AND placed_at + INTERVAL 168 HOUR
GROUP BY o.id, total

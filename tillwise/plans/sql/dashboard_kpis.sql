SELECT count(*) AS order_count, (SELECT count(*) FROM customers) AS customer_count,
    (SELECT count(*) FROM products) AS product_count,
    coalesce(sum(total), 0)::DECIMAL(28, 4) AS revenue,
    (sign(revenue) * ((abs(revenue * 20000)::HUGEINT + 100 * order_count)
        // nullif(200 * order_count, 0)))::DECIMAL(18, 0) * 0.01 AS ticket
FROM sales_orders

SELECT (SELECT count(*) FROM customers) + (SELECT count(*) FROM sales_orders)
    + (SELECT count(*) FROM order_items) + (SELECT count(*) FROM payments) AS row_count

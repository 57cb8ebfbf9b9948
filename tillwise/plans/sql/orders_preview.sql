SELECT * FROM sales_orders ORDER BY id LIMIT 3

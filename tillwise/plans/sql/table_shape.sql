SELECT count(*) AS row_count, (SELECT count(*) FROM (DESCRIBE sales_orders))::INT AS column_count
FROM sales_orders

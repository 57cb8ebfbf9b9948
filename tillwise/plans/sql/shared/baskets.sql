-- with: lines
SELECT DISTINCT order_id, product_id FROM lines

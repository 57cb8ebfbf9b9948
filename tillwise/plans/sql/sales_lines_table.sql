-- with: lines
SELECT item_id, order_id, customer_id, channel, placed_at, sale_month, product_id, product_name,
    category_id, quantity, line_total
FROM lines

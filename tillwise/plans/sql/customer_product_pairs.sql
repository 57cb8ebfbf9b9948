-- with: purchases
SELECT customer_id, product_id FROM purchases

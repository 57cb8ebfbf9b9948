-- with: sold
SELECT product_id, product_name FROM sold

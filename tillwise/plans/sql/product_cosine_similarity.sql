-- with: similarities
SELECT * FROM similarities WHERE product_a < product_b

-- with: lines
SELECT product_name FROM lines GROUP BY product_name ORDER BY count(*) DESC, product_name LIMIT 1

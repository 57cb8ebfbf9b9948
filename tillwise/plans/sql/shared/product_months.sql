-- with: lines
SELECT product_id, category_id, sale_month, sum(quantity)::BIGINT AS units
FROM lines
GROUP BY ALL

-- with: lines
SELECT year(placed_at)::INT AS sale_year, channel, category_id, sum(quantity)::BIGINT AS units,
    sum(line_total)::DECIMAL(28, 4) AS line_revenue, count(DISTINCT order_id) AS order_count,
    count(DISTINCT customer_id) AS customer_count
FROM lines
GROUP BY CUBE (sale_year, channel, category_id)
HAVING count(*) > 0

-- with: lines
SELECT product_name, sale_month, sum(quantity)::BIGINT AS units
FROM lines
WHERE placed_at < '2026-04-01'
GROUP BY ALL

-- with: best_versions
SELECT location_id, placed_at::DATE AS sale_date, count(*) AS order_count,
    sum(total)::DECIMAL(28, 4) AS revenue
FROM best_versions
WHERE channel = 'pos'
GROUP BY ALL

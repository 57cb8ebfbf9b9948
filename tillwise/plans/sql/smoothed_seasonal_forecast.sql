-- with: training_series, test_months
WITH RECURSIVE states(product_id, seen, level, trend, seasons) AS (
    SELECT product_id, 12::BIGINT, mean, 0::DOUBLE, [first - mean FOR first IN firsts]
    FROM (
        SELECT product_id, avg(units) AS mean, list(units ORDER BY month_no) AS firsts
        FROM training_series
        WHERE month_no <= 12
        GROUP BY product_id
    )
    UNION ALL
    SELECT s.product_id, month_no,
        0.3 * (units - seasons[month_no - 12]) + 0.7 * (level + trend) AS new_level,
        0.1 * (new_level - level) + 0.9 * trend,
        list_append(seasons, 0.2 * (units - new_level) + 0.8 * seasons[month_no - 12])
    FROM states s
    JOIN training_series t ON t.product_id = s.product_id AND month_no = seen + 1
),
projected AS (
    SELECT product_id, target AS sale_month,
        greatest(level + ahead * trend + seasons[seen + ahead - 12], 0) AS forecast
    FROM states, test_months
    WHERE seen >= 24
    QUALIFY seen = max(seen) OVER (PARTITION BY product_id)
)
SELECT projected.*, coalesce(units, 0) AS actual
FROM projected
LEFT JOIN product_months USING (product_id, sale_month)

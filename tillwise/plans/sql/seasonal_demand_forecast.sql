-- with: product_months, test_months
WITH baselines AS (
    SELECT product_id, category_id, target,
        sum(if(date_diff('month', sale_month, target) BETWEEN 1 AND 3, units, 0)) / 3 AS baseline,
        sum(if(sale_month = target, units, 0))::BIGINT AS actual
    FROM product_months, test_months
    GROUP BY product_id, category_id, target
    HAVING min(sale_month) < '2026-01-01'
),
weights AS (
    SELECT category_id, target,
        sum(if(date_diff('month', sale_month, target) % 12 = 0, units, 0)) AS own,
        sum(if(date_diff('month', sale_month, target) % 12 IN (1, 2, 3), units, 0)) / 3 AS usual
    FROM product_months, test_months
    WHERE year(sale_month) BETWEEN 2020 AND 2025
    GROUP BY ALL
)
SELECT product_id, target AS sale_month, baseline,
    if(usual > 0, baseline * own / usual, baseline) AS forecast, actual
FROM baselines
LEFT JOIN weights USING (category_id, target)

-- with: name_months
SELECT product_name, sale_month, coalesce(units, 0) AS units,
    if(sale_month < '2026-01-01', 'train', 'test') AS phase
FROM (
    SELECT product_name,
        unnest(generate_series(min(sale_month), max(sale_month), INTERVAL 1 MONTH))::DATE
    FROM name_months
    GROUP BY product_name
) months(product_name, sale_month)
LEFT JOIN name_months USING (product_name, sale_month)

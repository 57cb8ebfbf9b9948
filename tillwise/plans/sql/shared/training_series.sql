-- with: product_months
SELECT product_id, sale_month, coalesce(units, 0) AS units,
    row_number() OVER (PARTITION BY product_id ORDER BY sale_month) AS month_no
FROM (
    SELECT product_id,
        unnest(generate_series(min(sale_month), DATE '2025-12-01', INTERVAL 1 MONTH))::DATE
    FROM product_months
    GROUP BY product_id
) months(product_id, sale_month)
LEFT JOIN product_months USING (product_id, sale_month)

-- with: product_months
SELECT m.product_id, m.sale_month, m.units,
    if(
        min(e.sale_month) <= m.sale_month - INTERVAL 2 MONTH,
        sum(e.units) FILTER (date_diff('month', e.sale_month, m.sale_month) BETWEEN 0 AND 2) / 3,
        NULL
    ) AS next_forecast
FROM product_months m
JOIN product_months e USING (product_id)
GROUP BY m.product_id, m.sale_month, m.units

-- with: training_series, test_months
WITH fits AS (
    SELECT product_id, target AS sale_month, regr_slope(units, month_no) AS slope,
        regr_intercept(units, month_no) + slope * (count(*) + ahead) AS projected
    FROM training_series, test_months
    GROUP BY product_id, target, ahead
    HAVING count(*) >= 3
)
SELECT product_id, sale_month, slope, greatest(projected, 0) AS forecast,
    coalesce(units, 0) AS actual
FROM fits
LEFT JOIN product_months USING (product_id, sale_month)

-- with: name_series, test_months
SELECT product_name, target AS sale_month,
    if(len(earlier) >= 3, list_sum(earlier[:3]) / 3, NULL) AS forecast,
    actual, abs(forecast - actual) AS abs_error
FROM (
    SELECT product_name, target,
        list(units ORDER BY sale_month DESC) FILTER (sale_month < target) AS earlier,
        sum(if(sale_month = target, units, 0))::BIGINT AS actual
    FROM name_series, test_months
    GROUP BY ALL
)

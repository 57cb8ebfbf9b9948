WITH aged AS (
    SELECT customer_id, total,
        date_trunc('month', min(placed_at) OVER (PARTITION BY customer_id))::DATE AS cohort_month,
        date_diff('month', cohort_month, placed_at) AS months_since
    FROM sales_orders
),
grid AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size,
        unnest(generate_series(
            0, date_diff('month', cohort_month, (SELECT max(placed_at) FROM sales_orders))
        )) AS months_since
    FROM aged
    GROUP BY cohort_month
)
SELECT cohort_month, months_since::INT AS months_since, cohort_size,
    count(DISTINCT customer_id) AS active_customers,
    coalesce(sum(total), 0)::DECIMAL(28, 4) AS revenue, active_customers / cohort_size AS retention
FROM grid
LEFT JOIN aged USING (cohort_month, months_since)
GROUP BY cohort_month, months_since, cohort_size

-- with: store_days
SELECT *, revenue / calendar_days AS mean_revenue, revenue / nullif(selling_days, 0) AS biased_mean,
    row_number() OVER (ORDER BY mean_revenue, weekday_no)::INT AS rank_no,
    row_number() OVER (ORDER BY biased_mean NULLS LAST, weekday_no)::INT AS biased_rank
FROM (
    SELECT weekday_no, weekday_name, count(*) AS calendar_days,
        count(*) FILTER (order_count > 0) AS selling_days, sum(revenue)::DECIMAL(28, 4) AS revenue
    FROM store_days
    GROUP BY ALL
)

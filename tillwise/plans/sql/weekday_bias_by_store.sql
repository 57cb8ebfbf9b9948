WITH selling AS (
    SELECT location_id, placed_at::DATE AS day, sum(total) AS revenue
    FROM sales_orders
    WHERE channel = 'pos'
    GROUP BY ALL
),
calendars AS (
    SELECT location_id, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM selling
    GROUP BY location_id
),
means AS (
    SELECT location_id, isodow(day)::INT AS weekday_no, count(*) AS calendar_days,
        count(revenue) AS selling_days, coalesce(sum(revenue), 0) / count(*) AS mean_revenue,
        sum(revenue) / count(revenue) AS biased_mean
    FROM calendars
    LEFT JOIN selling USING (location_id, day)
    GROUP BY ALL
)
SELECT *,
    row_number() OVER (PARTITION BY location_id ORDER BY mean_revenue, weekday_no)::INT AS rank_no,
    row_number() OVER (PARTITION BY location_id ORDER BY biased_mean NULLS LAST, weekday_no)::INT
        AS biased_rank
FROM means

-- with: calendar
SELECT calendar_date AS sale_date, weekday_no, weekday_name, count(id) AS order_count,
    coalesce(sum(total), 0)::DECIMAL(28, 4) AS revenue
FROM calendar
LEFT JOIN (FROM sales_orders WHERE channel = 'pos') ON placed_at::DATE = calendar_date
GROUP BY ALL

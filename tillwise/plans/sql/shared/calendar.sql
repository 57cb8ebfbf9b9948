SELECT day::DATE AS calendar_date, isodow(day)::INT AS weekday_no,
    ['Segunda', 'Terça', 'Quarta', 'Quinta', 'Sexta', 'Sábado', 'Domingo'][isodow(day)]
        AS weekday_name,
    date_trunc('month', day)::DATE AS month_start
FROM (
    SELECT unnest(generate_series(min(placed_at)::DATE, max(placed_at)::DATE, INTERVAL 1 DAY))
    FROM sales_orders
) days(day)

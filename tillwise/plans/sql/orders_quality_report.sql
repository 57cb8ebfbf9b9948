-- with: csv_columns, order_records
SELECT export_no, count(record_id) AS row_count, width::INT AS column_count,
    min(created_at) AS min_created_at, max(created_at) AS max_created_at,
    min(total) AS min_total, max(total) AS max_total, avg(total) AS mean_total,
    count(record_id) - count(total) AS null_totals, count(*) FILTER (total < 0) AS negative_totals,
    count(record_id) - count(created_at) AS null_created_at,
    count(*) FILTER (created_at::DATE > '2026-08-11') AS future_orders
FROM csv_columns
LEFT JOIN order_records USING (export_no)
WHERE file_name = 'orders.csv' AND ordinal = 1
GROUP BY export_no, width

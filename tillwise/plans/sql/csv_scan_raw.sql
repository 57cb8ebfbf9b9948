-- with: csv_cells
SELECT c[1] AS id, c[2] AS order_number, c[3] AS channel, c[4] AS customer_id,
    c[5] AS salesperson_id, c[6] AS location_id, c[7] AS status, c[8] AS subtotal,
    c[9] AS discount_amount, c[10] AS total, c[11] AS placed_at, c[12] AS created_at,
    c[13] AS updated_at
FROM (
    SELECT list(cell ORDER BY ordinal) AS c
    FROM csv_cells
    WHERE export_no = 1 AND file_name = 'orders.csv'
    GROUP BY record_id
)

-- with: csv_cells
WITH cells AS (
    SELECT *, ordinal IN (2, 3, 7) AS is_text,
        CASE WHEN ordinal IN (1, 4, 5, 6) THEN as_integer IS NULL
            WHEN ordinal IN (8, 9, 10) THEN as_amount IS NULL
            WHEN ordinal IN (11, 12, 13) THEN as_timestamp IS NULL END AS is_unread
    FROM csv_cells
    WHERE file_name = 'orders.csv'
),
records AS (
    SELECT record_id, export_no, list(cell ORDER BY ordinal) AS texts,
        list(as_integer ORDER BY ordinal) AS integers, list(as_amount ORDER BY ordinal) AS amounts,
        list(as_timestamp ORDER BY ordinal) AS moments,
        CASE WHEN count(*) <> 13 THEN 'ragged'
            WHEN bool_or(is_unread AND text IS NOT NULL) THEN 'type'
            WHEN bool_or(ordinal <> 5 AND if(is_text, cell, text) IS NULL) THEN 'missing'
            WHEN bool_or(is_text AND length(cell) > 255) THEN 'length' END AS fault
    FROM cells
    GROUP BY ALL
)
SELECT record_id, export_no, integers[1] AS id, texts[2] AS order_number, texts[3] AS channel,
    integers[4] AS customer_id, integers[5] AS salesperson_id, integers[6] AS location_id,
    texts[7] AS status, amounts[8] AS subtotal, amounts[9] AS discount_amount, amounts[10] AS total,
    moments[11] AS placed_at, moments[12] AS created_at, moments[13] AS updated_at,
    coalesce(fault, if(
        record_id > min(record_id) OVER (PARTITION BY export_no, integers[1], fault),
        'duplicate_key', 'loaded'
    )) AS verdict
FROM records

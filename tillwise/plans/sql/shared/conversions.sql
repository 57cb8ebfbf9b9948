-- with: profile
-- Per column, what loading a file gives under its own definition and under the first export's.
WITH loads AS (
    SELECT f.file_id, f.export_no, f.file_name, f.record_count, d.export_no AS defined_in,
        d.file_name AS defined_by, d.table_name, d.ordinal, d.column_name, d.width, d.sql_type,
        d.nullable, d.is_primary_key, d.sql_type IN ('TEXT', 'VARCHAR(255)') AS is_text
    FROM profile f
    JOIN profile d ON d.table_name = f.table_name
    WHERE f.ordinal = 1 AND (d.file_id = f.file_id OR d.export_no = 1)
),
cells AS (
    SELECT loads.*, field_count = width AS whole, if(is_text, cell, text) AS given, as_amount,
        CASE sql_type WHEN 'BOOLEAN' THEN as_boolean::TEXT
            WHEN 'INTEGER' THEN try_cast(as_integer AS INT)::TEXT
            WHEN 'BIGINT' THEN as_integer::TEXT
            WHEN 'NUMERIC(18,4)' THEN as_amount::TEXT
            WHEN 'DATE' THEN as_date::TEXT
            WHEN 'TIMESTAMP' THEN as_timestamp::TEXT
            ELSE cell END AS value
    FROM loads
    LEFT JOIN csv_cells USING (file_id, ordinal)
)
SELECT export_no, file_name, record_count, defined_in, defined_by, table_name, ordinal, column_name,
    count(*) FILTER (NOT whole) AS ragged_records,
    count(*) FILTER (whole AND NOT nullable AND given IS NULL) AS null_errors,
    count(given) FILTER (whole AND value IS NULL) AS type_errors,
    count(*) FILTER (whole AND sql_type = 'VARCHAR(255)' AND length(given) > 255) AS length_errors,
    count(value) FILTER (whole AND is_primary_key)
        - count(DISTINCT value) FILTER (whole AND is_primary_key) AS key_errors,
    count(*) FILTER (whole AND given IS NULL) AS null_cells,
    sum(length(given)) FILTER (is_text) AS text_chars,
    sum(as_amount) FILTER (sql_type = 'NUMERIC(18,4)') AS numeric_sum
FROM cells
GROUP BY ALL

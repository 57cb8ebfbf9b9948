-- with: profile
WITH keyless AS (
    SELECT file_id, file_name, ordinal, record_count, distinct_count = record_count AS is_unique
    FROM profile
    WHERE export_no = 1
    QUALIFY NOT bool_or(is_primary_key) OVER (PARTITION BY file_id)
),
cells AS (
    SELECT keyless.*, record_id, text FROM keyless JOIN csv_cells USING (file_id, ordinal)
    WHERE text IS NOT NULL
)
SELECT a.file_name, a.ordinal AS first_ordinal, b.ordinal AS second_ordinal, a.record_count
FROM cells a
JOIN cells b USING (record_id)
WHERE a.ordinal = b.ordinal OR a.ordinal < b.ordinal AND NOT a.is_unique AND NOT b.is_unique
GROUP BY a.file_name, a.ordinal, b.ordinal, a.record_count
HAVING count(DISTINCT (a.text, b.text)) = a.record_count

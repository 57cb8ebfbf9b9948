-- One row per field of each header and record; an unquoted empty field is null.
WITH texts AS (
    SELECT file_id, NULL AS record_id, header_text AS line FROM export_files
    UNION ALL SELECT file_id, record_id, record_text FROM export_records
),
split AS (
    SELECT file_id, record_id, regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS raws
    FROM texts
),
fields AS (
    SELECT file_id, record_id, len(raws) AS field_count, unnest(raws) AS raw,
        generate_subscripts(raws, 1)::INT AS ordinal
    FROM split
)
SELECT file_id, export_no, file_name, record_id, field_count, ordinal,
    if(raw LIKE '"%"', replace(raw[2:-2], '""', '"'), nullif(raw, '')) AS cell,
    nullif(regexp_replace(cell, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'), '') AS text
FROM fields
JOIN export_files USING (file_id)
WHERE file_name LIKE '%.csv' AND file_name NOT LIKE '%/%'

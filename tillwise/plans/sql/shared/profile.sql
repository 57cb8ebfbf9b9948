-- with: evidence
SELECT *,
    CASE WHEN filled = 0 THEN 'TEXT'
        WHEN NOT name_hint AND boolean_count = filled THEN 'BOOLEAN'
        WHEN NOT name_hint AND integer_count = filled
            THEN if(max_magnitude > 2147483647, 'BIGINT', 'INTEGER')
        WHEN NOT name_hint AND number_count = filled THEN 'NUMERIC(18,4)'
        WHEN NOT name_hint AND date_count = filled THEN 'DATE'
        WHEN NOT name_hint AND timestamp_count = filled THEN 'TIMESTAMP'
        WHEN max_length <= 255 THEN 'VARCHAR(255)'
        ELSE 'TEXT' END AS sql_type,
    blank_count > 0 OR record_count = 0 AS nullable,
    ordinal IS NOT DISTINCT FROM min(ordinal) FILTER (
        heading = 'id' AND record_count > 0 AND distinct_count = record_count
    ) OVER (PARTITION BY file_id) AS is_primary_key
FROM evidence

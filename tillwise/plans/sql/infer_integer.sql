-- with: evidence
SELECT export_no, file_name, ordinal,
    CASE WHEN filled = 0 OR integer_count < filled THEN NULL
        WHEN max_magnitude > 2147483647 THEN 'BIGINT' ELSE 'INTEGER' END AS integer_type,
    filled - integer_count AS misfit_count
FROM evidence

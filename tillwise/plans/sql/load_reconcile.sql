-- with: file_loads
SELECT export_no, table_name, record_count AS source_rows,
    if(bool_and(sound) OVER (PARTITION BY export_no), record_count, NULL) AS loaded_rows,
    loaded_rows IS NOT NULL AS matches
FROM file_loads
WHERE defined_in = export_no

-- with: file_loads
SELECT export_no, file_name, table_name, bool_and(sound) OVER (PARTITION BY export_no) AS committed,
    record_count AS source_rows, if(committed, record_count, 0) AS loaded_rows,
    if(committed, null_cells, 0) AS null_cells, if(committed, text_chars, 0) AS text_chars,
    if(committed, numeric_sum, 0) AS numeric_sum
FROM file_loads
WHERE defined_in = export_no

-- with: conversions
SELECT export_no, file_name, ordinal, column_name,
    max(ragged_records) OVER (PARTITION BY export_no, file_name) AS ragged_records,
    null_errors, type_errors, length_errors, key_errors
FROM conversions
WHERE export_no > 1 AND defined_in = 1 AND defined_by = file_name

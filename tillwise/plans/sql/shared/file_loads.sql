-- with: conversions
SELECT export_no, file_name, record_count, defined_in, table_name,
    sum(ragged_records + null_errors + type_errors + length_errors + key_errors) = 0
        AND count(*) = count(DISTINCT column_name) AS sound,
    sum(null_cells)::BIGINT AS null_cells, coalesce(sum(text_chars), 0)::BIGINT AS text_chars,
    coalesce(sum(numeric_sum), 0) AS numeric_sum
FROM conversions
GROUP BY ALL

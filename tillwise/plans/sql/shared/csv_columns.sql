-- with: digits, csv_fields
SELECT file_id, export_no, file_name, ordinal, field_count AS width,
    coalesce(cell, '') AS source_name, coalesce(lower(text), '') AS heading,
    [
        regexp_replace(regexp_replace(words, leading_digit, 'col_\1'), '^$', 'col')
        FOR words IN [
            trim(regexp_replace(lower(name), '[^\pL\pN]+', '_', 'g'), '_')
            FOR name IN [file_name[:-5], coalesce(cell, '')]
        ]
    ] AS names,
    names[1] AS table_name, names[2] AS column_name
FROM csv_fields, digits
WHERE record_id IS NULL

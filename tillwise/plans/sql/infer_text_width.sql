-- with: evidence
SELECT export_no, file_name, ordinal, max_length,
    if(max_length <= 255, 'VARCHAR(255)', 'TEXT') AS text_type
FROM evidence

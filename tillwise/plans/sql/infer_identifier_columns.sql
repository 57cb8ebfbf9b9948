-- with: evidence
SELECT export_no, file_name, ordinal, source_name,
    filled > 0 AND number_count = filled AS looks_numeric
FROM evidence
WHERE name_hint

-- with: evidence
SELECT export_no, file_name, ordinal, record_count, blank_count, boolean_count, integer_count,
    number_count, date_count, timestamp_count, max_magnitude, max_length, name_hint
FROM evidence

-- with: evidence
SELECT export_no, file_name, ordinal, blank_count, filled = 0 AS all_blank FROM evidence

-- with: evidence
SELECT export_no, file_name, ordinal, filled > 0 AND date_count = filled AS fits,
    filled - date_count AS misfit_count
FROM evidence

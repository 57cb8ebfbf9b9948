-- with: evidence
SELECT export_no, file_name, ordinal, filled > 0 AND timestamp_count = filled AS fits,
    filled - timestamp_count AS misfit_count
FROM evidence

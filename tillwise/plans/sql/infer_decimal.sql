-- with: evidence
SELECT export_no, file_name, ordinal, filled > 0 AND number_count = filled AS fits,
    filled - number_count AS misfit_count
FROM evidence

-- with: evidence
SELECT export_no, file_name, ordinal, filled > 0 AND boolean_count = filled AS fits,
    filled - boolean_count AS misfit_count
FROM evidence

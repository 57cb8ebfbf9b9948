-- with: resolved_names
SELECT * FROM resolved_names

-- with: profile
SELECT export_no, file_name, ordinal, column_name FROM profile WHERE is_primary_key

-- with: profile
SELECT export_no, file_name, ordinal, column_name, sql_type FROM profile

-- with: profile
SELECT export_no, file_name, ordinal, table_name, source_name, column_name, sql_type, nullable,
    is_primary_key
FROM profile

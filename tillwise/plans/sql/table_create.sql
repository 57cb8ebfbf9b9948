-- with: profile
WITH baseline AS (
    FROM profile WHERE export_no = 1
), problems AS (
    SELECT 'several files would fill the table ' || table_name AS problem
    FROM baseline GROUP BY table_name HAVING count(DISTINCT file_name) > 1
    UNION ALL
    SELECT file_name || ': several columns would be named ' || column_name
    FROM baseline GROUP BY file_name, column_name HAVING count(*) > 1
)
SELECT table_name, ordinal, column_name,
    CASE sql_type WHEN 'INTEGER' THEN 'int' WHEN 'NUMERIC(18,4)' THEN 'decimal(18,4)'
        WHEN 'TIMESTAMP' THEN 'timestamp_ntz' WHEN 'VARCHAR(255)' THEN 'string'
        WHEN 'TEXT' THEN 'string' ELSE lower(sql_type) END AS data_type
FROM baseline
WHERE NOT EXISTS (FROM problems)
UNION ALL BY NAME
FROM problems

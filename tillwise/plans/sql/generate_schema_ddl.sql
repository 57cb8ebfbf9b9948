-- with: profile
SELECT file_name, row_number() OVER (ORDER BY file_name)::INT AS script_no, table_name,
    concat(
        'DROP TABLE IF EXISTS ', table_name, E';\nCREATE TABLE ', table_name, E' (\n',
        string_agg(
            concat('    ', column_name, ' ', sql_type, if(nullable, '', ' NOT NULL')), E',\n'
            ORDER BY ordinal
        ),
        max(E',\n    PRIMARY KEY (' || column_name || ')') FILTER (is_primary_key),
        E'\n);\n'
    ) AS ddl
FROM profile
WHERE export_no = 1
GROUP BY file_name, table_name

-- with: file_loads
WITH frozen AS (FROM file_loads WHERE defined_in = 1),
attempts AS (
    SELECT export_no,
        count(*) FILTER (file_name LIKE '%.csv' AND file_name NOT LIKE '%/%')
            = count(DISTINCT table_name) FILTER (sound) AS committed
    FROM export_files
    LEFT JOIN frozen USING (export_no, file_name)
    GROUP BY ALL
),
applied AS (SELECT frozen.* FROM frozen JOIN attempts USING (export_no) WHERE committed),
seen AS (FROM attempts, (SELECT DISTINCT table_name FROM frozen))
SELECT s.export_no, s.table_name, committed, a.export_no AS source_export_no,
    coalesce(record_count, 0) AS row_count, coalesce(null_cells, 0) AS null_cells
FROM seen s
ASOF LEFT JOIN applied a ON a.table_name = s.table_name AND s.export_no >= a.export_no

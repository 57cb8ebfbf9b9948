-- with: csv_cells
WITH records AS (
    SELECT export_no, file_name, max(text) FILTER (ordinal = 1) AS record_key,
        list(cell ORDER BY ordinal) AS cells
    FROM csv_cells
    WHERE file_name IN (
        SELECT file_name FROM export_files WHERE export_no = 1
        INTERSECT SELECT file_name FROM export_files WHERE export_no = 2
    )
    GROUP BY export_no, file_name, record_id
    HAVING record_key IS NOT NULL
    QUALIFY record_id = max(record_id) OVER (PARTITION BY export_no, file_name, record_key)
)
SELECT file_name, record_key,
    CASE WHEN o.cells IS NULL THEN 'inserted' WHEN n.cells IS NULL THEN 'deleted'
        ELSE 'changed' END AS difference,
    [
        i::INT FOR i IN generate_series(2, greatest(len(o.cells), len(n.cells)))
        IF o.cells IS NOT NULL AND n.cells IS NOT NULL
            AND coalesce(o.cells[i], '') <> coalesce(n.cells[i], '')
    ] AS changed_ordinals
FROM (FROM records WHERE export_no = 1) o
FULL JOIN (FROM records WHERE export_no = 2) n USING (file_name, record_key)
WHERE difference <> 'changed' OR len(changed_ordinals) > 0

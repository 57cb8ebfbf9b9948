-- with: csv_columns, csv_cells
SELECT h.export_no, h.file_name, list(coalesce(cell, '') ORDER BY h.ordinal) AS cells
FROM csv_columns h
JOIN export_records USING (file_id)
LEFT JOIN csv_cells USING (record_id, ordinal)
GROUP BY h.export_no, h.file_name, record_id

-- with: profile
WITH firsts AS (
    FROM profile QUALIFY ordinal = min(ordinal) OVER (PARTITION BY file_id, column_name)
),
successors AS (
    SELECT file_id, lead(export_no) OVER (PARTITION BY file_name ORDER BY export_no) AS later
    FROM export_files
),
earlier AS (SELECT * REPLACE (later AS export_no) FROM firsts JOIN successors USING (file_id))
SELECT export_no, file_name, column_name,
    CASE WHEN o.ordinal IS NULL THEN 'added' WHEN n.ordinal IS NULL THEN 'removed'
        ELSE 'changed' END AS drift,
    o.ordinal AS old_ordinal, n.ordinal AS new_ordinal,
    o.sql_type AS old_type, n.sql_type AS new_type,
    o.nullable AS old_nullable, n.nullable AS new_nullable,
    o.is_primary_key AS old_is_key, n.is_primary_key AS new_is_key
FROM earlier o
FULL JOIN firsts n USING (export_no, file_name, column_name)
WHERE export_no > 1 AND (old_ordinal, old_type, old_nullable, old_is_key)
    IS DISTINCT FROM (new_ordinal, new_type, new_nullable, new_is_key)

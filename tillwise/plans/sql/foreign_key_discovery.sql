-- with: evidence
WITH column_values AS (
    SELECT DISTINCT e.file_name, ordinal, heading, distinct_count, text
    FROM (
        FROM evidence
        WHERE export_no = 1
        QUALIFY heading <> 'id' OR ordinal = min(ordinal) OVER (PARTITION BY file_id, heading)
    ) e
    JOIN csv_cells USING (file_id, ordinal)
),
matches AS (
    SELECT c.file_name AS child_file, c.ordinal AS child_ordinal, p.file_name AS parent_file,
        c.distinct_count AS child_values, p.distinct_count AS parent_values,
        count(*) AS matched_values
    FROM column_values c
    JOIN column_values p USING (text)
    WHERE ends_with(c.heading, '_id') AND p.heading = 'id'
    GROUP BY ALL
)
SELECT *, row_number() OVER (
    PARTITION BY child_file, child_ordinal ORDER BY matched_values DESC, parent_values, parent_file
)::INT AS rank_no
FROM matches
WHERE 100 * matched_values >= 95 * child_values

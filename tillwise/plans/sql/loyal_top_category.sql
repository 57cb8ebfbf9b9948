-- with: loyal_units
SELECT * FROM loyal_units ORDER BY units DESC, category_id LIMIT 1

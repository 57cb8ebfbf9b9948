-- with: loyal_units
SELECT * FROM loyal_units

-- with: loyal
SELECT * FROM loyal

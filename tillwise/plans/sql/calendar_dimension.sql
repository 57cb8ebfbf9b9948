-- with: calendar
SELECT * FROM calendar

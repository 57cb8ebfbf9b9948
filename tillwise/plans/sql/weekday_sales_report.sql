-- with: weekdays
SELECT * FROM weekdays

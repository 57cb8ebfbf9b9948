-- with: metrics
SELECT * FROM metrics

-- with: name_series
SELECT * FROM name_series

-- with: name_months
SELECT * FROM name_months

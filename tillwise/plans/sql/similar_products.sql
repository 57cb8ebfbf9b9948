-- with: shelves
SELECT * FROM shelves

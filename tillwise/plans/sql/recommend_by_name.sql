-- with: target_shelf
SELECT * FROM target_shelf

-- with: best_versions
SELECT * FROM best_versions

-- with: training_series
WITH errors AS (
    SELECT s.product_id, window_months, s.month_no, abs(avg(e.units) - s.units) AS error
    FROM training_series s, (VALUES (1), (3), (6), (12)) windows(window_months), training_series e
    WHERE s.month_no > 12 AND e.product_id = s.product_id
        AND e.month_no BETWEEN s.month_no - window_months AND s.month_no - 1
    GROUP BY s.product_id, window_months, s.month_no, s.units
)
SELECT product_id, window_months, count(*)::INT AS months_scored, avg(error) AS mae,
    row_number() OVER (PARTITION BY product_id ORDER BY round(12 * sum(error)), window_months) = 1
        AS is_best
FROM errors
GROUP BY product_id, window_months

-- with: name_series
SELECT *, (lag(units, 1) OVER w + lag(units, 2) OVER w + lag(units, 3) OVER w) / 3 AS moving_average
FROM name_series
WINDOW w AS (PARTITION BY product_name ORDER BY sale_month)

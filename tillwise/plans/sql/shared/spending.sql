-- The ticket is rounded in integers, because DuckDB divides decimals as doubles.
SELECT customer_id, sum(total)::DECIMAL(28, 4) AS revenue, count(*) AS frequency,
    (sign(revenue) * ((abs(revenue * 20000)::HUGEINT + 100 * frequency) // (200 * frequency)))
        ::DECIMAL(18, 0) * 0.01 AS ticket
FROM sales_orders
GROUP BY customer_id

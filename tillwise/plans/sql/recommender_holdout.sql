-- with: purchases
WITH known AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS buyers
    FROM purchases
    WHERE first_placed < '2026-01-01'
),
targets AS (
    SELECT * FROM purchases SEMI JOIN known USING (customer_id) WHERE first_placed >= '2026-01-01'
),
judged AS (SELECT DISTINCT customer_id FROM targets),
neighbours AS (
    SELECT a.product_id, b.product_id AS similar_id,
        count(*) / sqrt(a.buyers * b.buyers) AS similarity
    FROM known a
    JOIN known b ON a.customer_id = b.customer_id AND a.product_id <> b.product_id
    GROUP BY a.product_id, b.product_id, a.buyers, b.buyers
    QUALIFY row_number() OVER (
        PARTITION BY a.product_id ORDER BY count(*) * count(*) / b.buyers DESC, b.product_id
    ) <= 5
),
scored(method, customer_id, product_id, score) AS (
    SELECT 'similarity', customer_id, similar_id, round(sum(similarity), 9)
    FROM judged JOIN known USING (customer_id) JOIN neighbours USING (product_id)
    GROUP BY customer_id, similar_id
    UNION ALL
    SELECT 'popularity', * FROM judged, (SELECT DISTINCT product_id, buyers FROM known)
),
offers AS (
    SELECT * FROM scored ANTI JOIN known USING (customer_id, product_id)
    QUALIFY row_number() OVER (
        PARTITION BY method, customer_id ORDER BY score DESC, product_id
    ) <= 5
)
SELECT method, (SELECT count(*) FROM judged) AS customer_count, count(score) AS recommended,
    count(t.product_id) AS hits,
    count(DISTINCT t.customer_id) / (SELECT nullif(count(*), 0) FROM judged) AS hit_rate
FROM (VALUES ('similarity'), ('popularity')) methods(method)
LEFT JOIN offers USING (method)
LEFT JOIN targets t USING (customer_id, product_id)
GROUP BY method

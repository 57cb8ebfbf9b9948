-- with: baskets
WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS support,
        count(DISTINCT order_id) OVER () AS all_baskets
    FROM baskets
)
SELECT a.product_id, b.product_id AS complement_id, count(*) AS shared_baskets,
    count(*) / a.support AS confidence, confidence / (b.support / a.all_baskets) AS lift
FROM counted a
JOIN counted b ON a.order_id = b.order_id AND a.product_id <> b.product_id
GROUP BY a.product_id, b.product_id, a.support, b.support, a.all_baskets
HAVING count(*) >= 5 AND count(*) * a.all_baskets > a.support * b.support

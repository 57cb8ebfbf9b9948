-- with: shelves
WITH scored AS (
    SELECT customer_id, similar_id AS product_id, sum(similarity) AS score
    FROM purchases
    JOIN shelves USING (product_id)
    WHERE similarity > 0
    GROUP BY customer_id, similar_id
)
SELECT customer_id,
    row_number() OVER (PARTITION BY customer_id ORDER BY round(score, 9) DESC, product_id)::INT
        AS rank_no,
    product_id, score
FROM scored
ANTI JOIN purchases USING (customer_id, product_id)
QUALIFY rank_no <= 5

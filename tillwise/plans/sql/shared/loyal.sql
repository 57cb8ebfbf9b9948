-- with: metrics
SELECT customer_id, row_number() OVER (ORDER BY ticket DESC, customer_id)::INT AS rank_no,
    revenue, frequency, ticket, category_count
FROM metrics
WHERE category_count >= 13
QUALIFY rank_no <= 10

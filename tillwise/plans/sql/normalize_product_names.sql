-- with: digits
WITH joined AS (
    SELECT id, name, trim(regexp_replace(lower(name), '[^\pL\pN]+', '_', 'g'), '_') AS words
    FROM products
)
SELECT id AS product_id,
    CASE WHEN words = '' THEN 'col' WHEN regexp_matches(words, leading_digit) THEN 'col_' || words
        ELSE words END AS normal_name,
    count(*) OVER (PARTITION BY normal_name) AS product_count,
    count(DISTINCT name) OVER (PARTITION BY normal_name) AS spelling_count
FROM joined, digits

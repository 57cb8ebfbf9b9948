-- with: lines, stock_counts
WITH figures AS (
    SELECT id,
        (
            SELECT greatest(sum(quantity), 0) FROM lines
            WHERE product_id = p.id AND sale_month BETWEEN '2026-05-01' AND '2026-07-01'
        )::BIGINT AS quarter_units,
        (
            SELECT coalesce(sum(greatest(counted_quantity, 0)), 0)
            FROM stock_counts JOIN product_variants v ON v.id = product_variant_id
            WHERE product_id = p.id
        )::DECIMAL(28, 4) AS on_hand
    FROM products p
)
SELECT id AS product_id, quarter_units / 3 AS monthly_demand, on_hand,
    on_hand / nullif(monthly_demand, 0) AS months_of_cover,
    greatest(ceil(quarter_units - on_hand), 0)::BIGINT AS units_to_buy,
    CASE WHEN units_to_buy > 0 THEN 'short' WHEN on_hand > 4 * quarter_units THEN 'excess'
        ELSE 'ok' END AS risk
FROM figures

-- with: stock_counts
SELECT product_variant_id, location_id, counted_at, counted_quantity,
    coalesce(sum(quantity) FILTER (counted_at IS NULL OR occurred_at <= counted_at), 0)
        ::DECIMAL(28, 4) AS ledger_quantity,
    (counted_quantity - ledger_quantity)::DECIMAL(28, 4) AS difference
FROM stock_counts
FULL JOIN stock_movements USING (product_variant_id, location_id)
GROUP BY product_variant_id, location_id, counted_at, counted_quantity
HAVING difference IS DISTINCT FROM 0

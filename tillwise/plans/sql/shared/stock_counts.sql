SELECT product_variant_id, location_id, updated_at AS counted_at,
    quantity_on_hand AS counted_quantity
FROM stock_levels
QUALIFY row_number() OVER (
    PARTITION BY product_variant_id, location_id ORDER BY updated_at DESC, quantity_on_hand
) = 1

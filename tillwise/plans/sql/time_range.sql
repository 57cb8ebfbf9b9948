SELECT unnest(['placed_at', 'created_at', 'updated_at']) AS column_name,
    unnest([min(placed_at), min(created_at), min(updated_at)]) AS earliest,
    unnest([max(placed_at), max(created_at), max(updated_at)]) AS latest
FROM sales_orders

SELECT unnest(['subtotal', 'discount_amount', 'total']) AS column_name,
    unnest([min(subtotal), min(discount_amount), min(total)]) AS min_amount,
    unnest([max(subtotal), max(discount_amount), max(total)]) AS max_amount,
    unnest([avg(subtotal), avg(discount_amount), avg(total)]) AS mean_amount
FROM sales_orders

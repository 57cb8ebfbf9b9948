-- with: store_days
SELECT sale_date, order_count, revenue FROM store_days WHERE order_count > 0

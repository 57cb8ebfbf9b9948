WITH amounts AS (SELECT subtotal, discount_amount, total FROM order_feed)
SELECT *
FROM (
    UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM amounts)
    ON COLUMNS(*) INTO NAME column_name VALUE null_count
)
JOIN (
    UNPIVOT (SELECT count(nullif(COLUMNS(*) < 0, false)) FROM amounts)
    ON COLUMNS(*) INTO NAME column_name VALUE negative_count
) USING (column_name)

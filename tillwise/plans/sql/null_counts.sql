UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM order_feed)
ON COLUMNS(*) INTO NAME column_name VALUE null_count

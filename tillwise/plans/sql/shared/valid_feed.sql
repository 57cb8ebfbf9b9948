SELECT DISTINCT * FROM order_feed WHERE COLUMNS(* EXCLUDE (salesperson_id)) IS NOT NULL

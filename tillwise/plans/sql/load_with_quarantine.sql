-- with: order_records
SELECT record_id, export_no, id AS order_id, verdict FROM order_records

-- with: order_records
SELECT * EXCLUDE (record_id, export_no, verdict)
FROM order_records
WHERE export_no = 2
QUALIFY bool_and(verdict = 'loaded') OVER ()

-- with: order_records
SELECT export_no, id AS order_id, total, placed_at, verdict = 'ragged' AS ragged FROM order_records

-- with: spending
SELECT customer_id, revenue, frequency FROM spending

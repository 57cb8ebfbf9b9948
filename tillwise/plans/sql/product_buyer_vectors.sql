-- with: sold
SELECT product_id, product_name, buyer_count, list(customer_id ORDER BY customer_id) AS buyer_ids
FROM sold
JOIN purchases USING (product_id)
GROUP BY ALL

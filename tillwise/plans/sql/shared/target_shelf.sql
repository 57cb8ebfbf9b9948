-- with: shelves, resolved_names, target_name
SELECT rank_no, product_name AS target_name, product_id AS target_id, ambiguous,
    similar_id AS product_id, similar_name AS product_name, similarity
FROM target_name
JOIN resolved_names USING (product_name)
JOIN shelves USING (product_id)

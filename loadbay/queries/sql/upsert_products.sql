SELECT * FROM current_products
UNION ALL BY NAME
SELECT * FROM stored_products ANTI JOIN current_products USING (product_id)

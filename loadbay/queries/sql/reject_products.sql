SELECT * EXCLUDE (arrived_at), 'product_id is null' AS rejection_reason
FROM raw_products
WHERE product_id IS NULL OR product_id = ''

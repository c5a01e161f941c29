SELECT * EXCLUDE (arrived_at), 'id is null' AS rejection_reason
FROM raw_order_items
WHERE id IS NULL
QUALIFY row_no = min(row_no) OVER (PARTITION BY file_id)

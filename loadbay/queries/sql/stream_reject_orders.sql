SELECT * EXCLUDE (arrived_at), 'order_id is null' AS rejection_reason
FROM raw_orders
WHERE order_id IS NULL
QUALIFY row_no = min(row_no) OVER (PARTITION BY file_id)

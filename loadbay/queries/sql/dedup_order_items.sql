SELECT * EXCLUDE (arrived_at), count(*) OVER same_key AS copies
FROM raw_order_items
WINDOW same_key AS (PARTITION BY file_id, id)
QUALIFY row_no = min(row_no) OVER same_key

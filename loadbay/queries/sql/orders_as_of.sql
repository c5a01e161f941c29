SELECT as_of, order_num, order_id, user_id, order_timestamp, total_amount, date
FROM order_rows
JOIN (VALUES (TIMESTAMP '2025-04-14'), (TIMESTAMP '2025-04-28')) AS instants(as_of)
    ON arrived_at <= as_of
WHERE order_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY as_of, order_id ORDER BY arrived_at DESC, file_id DESC, row_no)

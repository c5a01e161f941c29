SELECT order_id, user_id, row_number() OVER earlier AS order_seq,
       lag(order_id) OVER earlier AS previous_order_id,
       (epoch_us(order_timestamp) - epoch_us(lag(order_timestamp) OVER earlier)) / 86400e6
           AS gap_days
FROM current_orders
WHERE user_id IS NOT NULL AND order_timestamp IS NOT NULL
WINDOW earlier AS (PARTITION BY user_id ORDER BY order_timestamp, order_id)

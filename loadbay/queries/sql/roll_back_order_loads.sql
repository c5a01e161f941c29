WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY order_id ORDER BY arrived_at DESC NULLS LAST, file_id DESC, row_no) AS rank
    FROM (SELECT * FROM order_rows WHERE order_id IS NOT NULL
          UNION ALL BY NAME
          SELECT * REPLACE (make_timestamp(epoch_us(order_timestamp)) AS order_timestamp)
          FROM stored_orders)
),
remaining AS (
    SELECT * FROM ranked
    WHERE arrived_at IS NULL
       OR arrived_at < TIMESTAMP '2025-04-07' OR arrived_at >= TIMESTAMP '2025-04-10'
    QUALIFY rank = min(rank) OVER (PARTITION BY order_id)
)
SELECT order_id,
       CASE WHEN rank IS NULL THEN 'removed' WHEN rank = 1 THEN 'kept' ELSE 'reverted' END AS action,
       order_num, user_id, order_timestamp, total_amount, date
FROM (SELECT order_id FROM merged_orders) LEFT JOIN remaining USING (order_id)

WITH lost AS (
    SELECT 'orders' AS dataset, file_id, typed.arrived_at,
           CASE WHEN typed.order_timestamp IS NULL THEN raw.order_timestamp END AS order_timestamp,
           CASE WHEN typed.date IS NULL THEN raw.date END AS date,
           NULL AS days_since_prior_order
    FROM raw_orders AS raw JOIN order_rows AS typed USING (file_id, row_no)
    UNION ALL
    SELECT 'order-items', file_id, typed.arrived_at,
           CASE WHEN typed.order_timestamp IS NULL THEN raw.order_timestamp END,
           CASE WHEN typed.date IS NULL THEN raw.date END,
           CASE WHEN typed.days_since_prior_order IS NULL THEN raw.days_since_prior_order END
    FROM raw_order_items AS raw JOIN item_rows AS typed USING (file_id, row_no)
)
SELECT dataset, column_name, raw_value, count(*) AS row_count,
       count(DISTINCT file_id) AS file_count, min(arrived_at) AS first_arrived_at
FROM lost UNPIVOT (raw_value FOR column_name IN (order_timestamp, date, days_since_prior_order))
GROUP BY ALL

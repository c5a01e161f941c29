WITH lags AS (
    SELECT CAST(order_timestamp AS DATE) AS order_day,
           (epoch_us(arrived) - epoch_us(order_timestamp)) / 3600e6 AS hours
    FROM current_orders
    JOIN (SELECT order_id, min(arrived_at) AS arrived FROM order_rows GROUP BY ALL) USING (order_id)
    WHERE order_timestamp IS NOT NULL
)
SELECT order_day, count(*) AS order_count, count(*) FILTER (hours > 48) AS late_orders,
       median(hours) AS median_hours, max(hours) AS max_hours
FROM lags
GROUP BY order_day

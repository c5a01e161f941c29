WITH notices AS (
    SELECT event_time, file_id
    FROM routed_events JOIN landing_files USING (bucket, object_key)
    WHERE uploaded_at <= event_time
    QUALIFY 1 = row_number() OVER (PARTITION BY event_id ORDER BY uploaded_at DESC, file_id DESC)
),
waits AS (
    SELECT object_key, uploaded_at, (epoch_us(min(event_time)) - epoch_us(uploaded_at)) / 1e6 AS delay
    FROM landing_files LEFT JOIN notices USING (file_id)
    GROUP BY file_id, object_key, uploaded_at
)
SELECT make_timestamp(epoch_us(uploaded_at))::DATE AS upload_day,
       CASE WHEN contains(object_key, '/products/') THEN 'products'
            WHEN contains(object_key, '/orders/') THEN 'orders'
            WHEN contains(object_key, '/order-items/') THEN 'order-items' END AS dataset,
       count(*) AS upload_count, count(*) - count(delay) AS unannounced_uploads,
       avg(delay) AS mean_seconds, max(delay) AS max_seconds
FROM waits
GROUP BY ALL

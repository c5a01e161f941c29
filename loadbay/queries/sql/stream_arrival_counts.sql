SELECT date_trunc('hour', make_timestamp(epoch_us(event_time))) AS hour_start,
       CASE WHEN bucket IS NULL THEN 'MissingFileDetailsError'
            ELSE coalesce(dataset, 'InvalidFileTypeError') END AS route,
       count(*) AS event_count
FROM routed_events
GROUP BY ALL

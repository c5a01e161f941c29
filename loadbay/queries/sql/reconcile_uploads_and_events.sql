WITH matched AS (
    SELECT event_id, e.bucket, e.object_key, arg_max(file_id, (uploaded_at, file_id)) AS file_id
    FROM routed_events AS e
    LEFT JOIN landing_files AS u
        ON u.bucket = e.bucket AND u.object_key = e.object_key AND uploaded_at <= event_time
    WHERE e.bucket IS NOT NULL
    GROUP BY ALL
),
per_event AS (
    SELECT bucket, object_key, count(*) AS events, count(*) FILTER (file_id IS NULL) AS dangling
    FROM matched GROUP BY ALL
),
per_upload AS (
    SELECT bucket, object_key, count(*) AS uploads, count(*) FILTER (seen IS NULL) AS unannounced
    FROM landing_files
    LEFT JOIN (SELECT DISTINCT file_id, true AS seen FROM matched) USING (file_id)
    GROUP BY ALL
)
SELECT bucket, object_key,
       coalesce(uploads, 0) AS upload_count, coalesce(events, 0) AS event_count,
       coalesce(unannounced, 0) AS unannounced_uploads, coalesce(dangling, 0) AS dangling_events
FROM per_upload FULL JOIN per_event USING (bucket, object_key)

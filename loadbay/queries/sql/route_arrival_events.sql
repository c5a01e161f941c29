SELECT event_id, bucket, object_key, dataset,
       CASE WHEN ends_with(object_key, '.csv') THEN 'csv'
            WHEN ends_with(object_key, '.xlsx') THEN 'xlsx' END AS format,
       's3://' || bucket || '/' || object_key AS uri,
       CASE WHEN bucket IS NULL THEN 'MissingFileDetailsError'
            WHEN dataset IS NULL THEN 'InvalidFileTypeError' END AS error
FROM routed_events

SELECT file_id,
       first_value(file_id) OVER copies AS original_file_id,
       octet_length(content) AS size_bytes,
       bucket = first_value(bucket) OVER copies
           AND object_key = first_value(object_key) OVER copies AS same_place
FROM landing_files
WINDOW copies AS (PARTITION BY content ORDER BY uploaded_at, file_id)
QUALIFY file_id <> original_file_id

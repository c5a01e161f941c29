SELECT now.order_id, now.file_id, was.file_id AS previous_file_id,
       coalesce(now.order_timestamp < was.order_timestamp, false) AS older_timestamp,
       CAST(was.order_num IS NOT NULL AND now.order_num IS NULL AS INTEGER)
       + CAST(was.user_id IS NOT NULL AND now.user_id IS NULL AS INTEGER)
       + CAST(was.order_timestamp IS NOT NULL AND now.order_timestamp IS NULL AS INTEGER)
       + CAST(was.total_amount IS NOT NULL AND now.total_amount IS NULL AS INTEGER)
       + CAST(was.date IS NOT NULL AND now.date IS NULL AS INTEGER) AS erased_count
FROM order_versions AS now
JOIN order_versions AS was ON was.order_id = now.order_id AND was.version_no = now.version_no - 1
WHERE older_timestamp OR erased_count > 0

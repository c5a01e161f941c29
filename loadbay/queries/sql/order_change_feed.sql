WITH compared AS (
    SELECT now.*, concat_ws(',',
        CASE WHEN now.order_num IS DISTINCT FROM was.order_num THEN 'order_num' END,
        CASE WHEN now.user_id IS DISTINCT FROM was.user_id THEN 'user_id' END,
        CASE WHEN now.order_timestamp IS DISTINCT FROM was.order_timestamp
             THEN 'order_timestamp' END,
        CASE WHEN now.total_amount IS DISTINCT FROM was.total_amount THEN 'total_amount' END,
        CASE WHEN now.date IS DISTINCT FROM was.date THEN 'date' END) AS differing
    FROM order_versions AS now
    LEFT JOIN order_versions AS was
        ON was.order_id = now.order_id AND was.version_no = now.version_no - 1
)
SELECT file_id, CAST(version_no AS INTEGER) AS version_no,
       CASE WHEN version_no = 1 THEN 'insert' WHEN differing = '' THEN 'unchanged'
            ELSE 'update' END AS change,
       CASE WHEN change = 'update' THEN differing END AS changed_columns,
       order_num, order_id, user_id, order_timestamp, total_amount, date
FROM compared

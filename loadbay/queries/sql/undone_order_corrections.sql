WITH changes AS (
    SELECT order_id, file_id, version_no,
           (order_num, user_id, order_timestamp, total_amount, date) AS state,
           lag(file_id) OVER versions AS undone_file_id
    FROM order_versions
    WINDOW versions AS (PARTITION BY order_id ORDER BY version_no)
    QUALIFY state IS DISTINCT FROM lag(state) OVER versions
)
SELECT order_id, file_id, undone_file_id,
       lag(file_id) OVER (PARTITION BY order_id, state ORDER BY version_no) AS restored_file_id
FROM changes
QUALIFY restored_file_id IS NOT NULL

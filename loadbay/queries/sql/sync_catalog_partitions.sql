SELECT 'before' AS stage, date, count(*) AS record_count FROM stored_orders GROUP BY date
UNION ALL
SELECT 'after', date, count(*) FROM merged_orders GROUP BY date

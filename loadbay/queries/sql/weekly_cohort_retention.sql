WITH activity AS (
    SELECT user_id, week, min(week) OVER (PARTITION BY user_id) AS cohort_week
    FROM (SELECT DISTINCT user_id, CAST(date_trunc('week', date) AS DATE) AS week
          FROM current_orders WHERE user_id IS NOT NULL AND date IS NOT NULL)
)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS week_offset,
       count(*) AS active_users, cohort_size, count(*) / cohort_size AS retention
FROM activity
JOIN (SELECT cohort_week, count(DISTINCT user_id) AS cohort_size FROM activity GROUP BY ALL)
    USING (cohort_week)
GROUP BY cohort_week, week, cohort_size

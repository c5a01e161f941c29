WITH bought AS (
    SELECT o.user_id, department, count(*) AS n
    FROM department_items JOIN current_orders AS o USING (order_id)
    GROUP BY ALL
),
tastes AS (
    SELECT user_id, sum(n) AS items,
           first(department ORDER BY n DESC, department)
               FILTER (department IS NOT NULL) AS top_department
    FROM bought GROUP BY user_id
)
SELECT user_id, count(*) AS order_count, coalesce(sum(amount), 0) AS revenue,
       min(date) AS first_date, max(date) AS last_date,
       CAST(coalesce(items, 0) AS BIGINT) AS item_count, top_department
FROM order_amounts LEFT JOIN tastes USING (user_id)
WHERE user_id IS NOT NULL
GROUP BY ALL

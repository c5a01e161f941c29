SELECT CASE grouping(department, date) WHEN 0 THEN 'day' WHEN 1 THEN 'department'
            ELSE 'total' END AS level,
       department, date, count(*) AS item_count,
       count(DISTINCT order_id) AS order_count, count(DISTINCT user_id) AS buyer_count
FROM department_items
GROUP BY ROLLUP (department, date)

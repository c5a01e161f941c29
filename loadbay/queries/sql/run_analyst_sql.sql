SELECT department, count(*) AS item_count, count(*) FILTER (reordered = 1) AS repeat_items,
       count(DISTINCT current_orders.user_id) AS buyer_count
FROM department_items JOIN current_orders USING (order_id)
WHERE department <> ''
GROUP BY department

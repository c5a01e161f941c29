SELECT coalesce(o.order_id, item.order_id) AS order_id,
       bool_or(o.order_id IS NOT NULL) AS has_order,
       count(id) AS item_count,
       count(*) FILTER (item.user_id <> o.user_id) AS user_mismatches,
       count(*) FILTER (item.date <> o.date) AS date_mismatches,
       list_sort(list(coalesce(add_to_cart_order, 0))) = range(1, count(id) + 1) AS cart_complete
FROM current_orders AS o
FULL JOIN (SELECT * FROM current_items WHERE order_id IS NOT NULL) AS item
    ON item.order_id = o.order_id
GROUP BY 1

SELECT product_id, count(*) AS item_count, count(DISTINCT user_id) AS buyer_count,
       avg(reordered) FILTER (reordered IN (0, 1)) AS reorder_rate,
       avg(add_to_cart_order) AS mean_cart_position
FROM current_items
WHERE product_id IS NOT NULL
GROUP BY product_id

SELECT id, order_id, product_id, add_to_cart_order, reordered,
       o.user_id, o.order_timestamp, total_amount, product_name, department, item.date
FROM current_items AS item
LEFT JOIN current_orders AS o USING (order_id)
LEFT JOIN current_products USING (product_id)

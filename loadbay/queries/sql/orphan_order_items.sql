SELECT id, item.order_id, item.product_id,
       CASE WHEN item.order_id IS NULL THEN 'no_id'
            WHEN o.order_id IS NULL THEN 'unknown' ELSE 'found' END AS order_status,
       CASE WHEN item.product_id IS NULL THEN 'no_id'
            WHEN p.product_id IS NULL THEN 'unknown' ELSE 'found' END AS product_status
FROM current_items AS item
LEFT JOIN current_orders AS o ON o.order_id = item.order_id
LEFT JOIN current_products AS p ON p.product_id = item.product_id
WHERE o.order_id IS NULL OR p.product_id IS NULL

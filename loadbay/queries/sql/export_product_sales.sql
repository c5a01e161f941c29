SELECT product_id, nullif(product_name, '') AS product_name, nullif(department, '') AS department,
       count(id) AS item_count, count(DISTINCT order_id) AS order_count
FROM current_products LEFT JOIN current_items USING (product_id)
GROUP BY ALL

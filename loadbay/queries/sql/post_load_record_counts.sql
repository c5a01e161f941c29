SELECT 'products' AS table_name, count(*) AS record_count FROM current_products
UNION ALL SELECT 'orders', count(*) FROM current_orders
UNION ALL SELECT 'order_items', count(*) FROM current_items

SELECT dataset, record_key, plain_key,
       count(*) OVER (PARTITION BY dataset, plain_key) AS spellings
FROM (SELECT *, regexp_replace(lower(trim(record_key, ' ')), '^0*(\d+)(\.0+)?$', '\1') AS plain_key
      FROM (SELECT 'products' AS dataset, product_id AS record_key FROM current_products
            UNION ALL SELECT 'orders', order_id FROM current_orders
            UNION ALL SELECT 'order-items', id FROM current_items))
QUALIFY spellings > 1

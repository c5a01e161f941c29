SELECT dataset, file_id,
       count(*) AS rows_read,
       count(DISTINCT record_key) AS rows_accepted,
       CASE WHEN dataset = 'products' THEN count(*) - count(record_key)
            ELSE least(count(*) - count(record_key), 1) END AS rows_rejected,
       rows_read - rows_accepted - rows_rejected AS rows_duplicate
FROM (SELECT 'products' AS dataset, file_id, nullif(product_id, '') AS record_key FROM raw_products
      UNION ALL SELECT 'orders', file_id, order_id FROM raw_orders
      UNION ALL SELECT 'order-items', file_id, id FROM raw_order_items)
GROUP BY dataset, file_id

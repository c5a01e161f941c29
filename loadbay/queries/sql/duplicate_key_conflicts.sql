WITH key_groups AS (
    SELECT 'products' AS dataset, file_id, product_id AS record_key, count(*) AS row_count,
           count(DISTINCT (department_id, department, product_name)) AS variants,
           min(row_no) AS kept_row_no
    FROM raw_products WHERE product_id <> '' GROUP BY ALL
    UNION ALL
    SELECT 'orders', file_id, order_id, count(*),
           count(DISTINCT (order_num, user_id, order_timestamp, total_amount, date)), min(row_no)
    FROM raw_orders WHERE order_id IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT 'order-items', file_id, id, count(*),
           count(DISTINCT (order_id, user_id, days_since_prior_order, product_id,
                           add_to_cart_order, reordered, order_timestamp, date)), min(row_no)
    FROM raw_order_items WHERE id IS NOT NULL GROUP BY ALL
)
SELECT * FROM key_groups WHERE variants > 1

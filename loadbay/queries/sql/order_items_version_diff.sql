WITH states AS (
    SELECT state, id, product_id, date,
           (order_id, user_id, days_since_prior_order, product_id, add_to_cart_order, reordered,
            order_timestamp, date) AS content
    FROM item_rows
    JOIN (VALUES ('old', TIMESTAMP '2025-04-21'), ('new', TIMESTAMP '2025-04-28'))
        AS instants(state, as_of) ON arrived_at <= as_of
    WHERE id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY state, id ORDER BY arrived_at DESC, file_id DESC, row_no)
)
SELECT now.id, CASE WHEN was.id IS NULL THEN 'inserted' ELSE 'updated' END AS change,
       was.product_id AS old_product_id, now.product_id AS new_product_id,
       was.date AS old_date, now.date AS new_date
FROM (SELECT * FROM states WHERE state = 'new') AS now
LEFT JOIN (SELECT * FROM states WHERE state = 'old') AS was ON was.id = now.id
WHERE now.content IS DISTINCT FROM was.content

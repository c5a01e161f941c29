-- Views that the other statements build on. Instants are plain timestamps in UTC.
WITH
dated_texts AS (
    SELECT order_timestamp, date FROM raw_orders
    UNION
    SELECT order_timestamp, date FROM raw_order_items
),
readable_dates AS (
    SELECT DISTINCT date AS text, try_cast(date AS DATE) AS value
    FROM dated_texts
    WHERE regexp_full_match(date, '\d{4}-\d\d-\d\d') AND date NOT LIKE '0000%'
),
readable_timestamps AS (
    SELECT text, make_timestamp(epoch_us(
        CASE WHEN regexp_matches(bare, '(Z|[+-]\d\d:\d\d)$') THEN try_cast(bare AS TIMESTAMPTZ)
             ELSE try_cast(bare AS TIMESTAMP) AT TIME ZONE 'UTC' END)) AS value
    FROM (SELECT DISTINCT order_timestamp AS text, trim(order_timestamp, ' ') AS bare
          FROM dated_texts)
    WHERE bare NOT LIKE '0000%' AND regexp_full_match(bare,
        '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?)?)?')
),
product_rows AS (
    SELECT * REPLACE (make_timestamp(epoch_us(arrived_at)) AS arrived_at) FROM raw_products
),
order_rows AS (
    SELECT raw.* REPLACE (
        make_timestamp(epoch_us(arrived_at)) AS arrived_at,
        instant.value AS order_timestamp,
        day.value AS date)
    FROM raw_orders AS raw
    LEFT JOIN readable_timestamps AS instant ON instant.text = raw.order_timestamp
    LEFT JOIN readable_dates AS day ON day.text = raw.date
),
item_rows AS (
    SELECT raw.* REPLACE (
        make_timestamp(epoch_us(arrived_at)) AS arrived_at,
        CASE WHEN regexp_full_match(days_since_prior_order,
                                    ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
             THEN try_cast(days_since_prior_order AS DOUBLE) END AS days_since_prior_order,
        instant.value AS order_timestamp,
        day.value AS date)
    FROM raw_order_items AS raw
    LEFT JOIN readable_timestamps AS instant ON instant.text = raw.order_timestamp
    LEFT JOIN readable_dates AS day ON day.text = raw.date
),
current_products AS (
    SELECT * EXCLUDE (file_id, row_no, arrived_at) FROM product_rows WHERE product_id <> ''
    QUALIFY 1 = row_number() OVER (
        PARTITION BY product_id ORDER BY arrived_at DESC, file_id DESC, row_no)
),
current_orders AS (
    SELECT * EXCLUDE (file_id, row_no, arrived_at) FROM order_rows WHERE order_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY order_id ORDER BY arrived_at DESC, file_id DESC, row_no)
),
current_items AS (
    SELECT * EXCLUDE (file_id, row_no, arrived_at) FROM item_rows WHERE id IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY id ORDER BY arrived_at DESC, file_id DESC, row_no)
),
order_amounts AS (
    SELECT *, CASE WHEN isfinite(total_amount) THEN total_amount END AS amount FROM current_orders
),
order_versions AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY arrived_at, file_id) AS version_no
    FROM (SELECT * FROM order_rows WHERE order_id IS NOT NULL
          QUALIFY row_no = min(row_no) OVER (PARTITION BY file_id, order_id))
),
merged_orders AS (
    SELECT * FROM current_orders
    UNION ALL BY NAME
    SELECT * REPLACE (make_timestamp(epoch_us(order_timestamp)) AS order_timestamp)
    FROM stored_orders ANTI JOIN current_orders USING (order_id)
),
department_items AS (
    SELECT current_items.*, department
    FROM current_items LEFT JOIN current_products USING (product_id)
),
basket_lines AS (
    SELECT DISTINCT order_id, product_id FROM current_items
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL
),
product_baskets AS (
    SELECT product_id, count(*) AS baskets FROM basket_lines GROUP BY product_id
),
product_pairs AS (
    SELECT pairs.*, a.baskets AS baskets_a, b.baskets AS baskets_b
    FROM (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS together
          FROM basket_lines AS a JOIN basket_lines AS b USING (order_id)
          WHERE a.product_id < b.product_id
          GROUP BY ALL) AS pairs
    JOIN product_baskets AS a ON a.product_id = product_a
    JOIN product_baskets AS b ON b.product_id = product_b
),
routed_events AS (
    SELECT event_id, event_time,
           named ->> '$.detail.bucket.name' AS bucket,
           named ->> '$.detail.object.key' AS object_key,
           CASE WHEN contains(object_key, '/products/') THEN 'products'
                WHEN contains(object_key, '/orders/') THEN 'orders'
                WHEN contains(object_key, '/order-items/') THEN 'order-items' END AS dataset
    FROM (SELECT DISTINCT event_id, event_time,
                 CASE WHEN json_valid(payload) THEN payload END AS document,
                 CASE WHEN json_type(document, '$.detail.bucket.name') = 'VARCHAR'
                       AND json_type(document, '$.detail.object.key') = 'VARCHAR'
                      THEN document END AS named
          FROM arrival_events)
)

SELECT id, item.product_id, order_timestamp, listing.product_id IS NOT NULL AS listed_then,
       listing.department AS department_then, item.department AS department_now
FROM department_items AS item
LEFT JOIN (SELECT * FROM product_rows WHERE product_id <> '') AS listing
    ON listing.product_id = item.product_id AND arrived_at <= order_timestamp
QUALIFY 1 = row_number() OVER (PARTITION BY id ORDER BY arrived_at DESC, file_id DESC, row_no)

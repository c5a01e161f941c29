SELECT order_num, order_id, user_id,
       make_timestamp(epoch_us(order_timestamp)) AS order_timestamp, total_amount, date
FROM stored_orders
WHERE date BETWEEN DATE '2025-03-24' AND DATE '2025-03-30'

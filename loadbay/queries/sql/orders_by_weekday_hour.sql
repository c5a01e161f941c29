SELECT CAST(isodow(order_timestamp) AS INTEGER) AS weekday,
       CAST(hour(order_timestamp) AS INTEGER) AS hour,
       count(*) AS order_count, coalesce(sum(amount), 0) AS revenue
FROM order_amounts
WHERE order_timestamp IS NOT NULL
GROUP BY ALL

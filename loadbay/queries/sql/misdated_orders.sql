SELECT date, order_timestamp::DATE AS order_day,
       count(*) AS order_count, coalesce(sum(amount), 0) AS revenue
FROM order_amounts
WHERE order_timestamp IS NOT NULL AND date IS DISTINCT FROM order_timestamp::DATE
GROUP BY ALL

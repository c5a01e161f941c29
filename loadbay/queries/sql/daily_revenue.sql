SELECT date, count(*) AS order_count, coalesce(sum(amount), 0) AS revenue,
       avg(amount) AS average_amount, count(DISTINCT user_id) AS buyer_count
FROM order_amounts
GROUP BY date

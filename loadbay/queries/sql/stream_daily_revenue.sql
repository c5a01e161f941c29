SELECT date, count(*) AS order_count, coalesce(sum(amount), 0) AS revenue
FROM order_amounts
GROUP BY date

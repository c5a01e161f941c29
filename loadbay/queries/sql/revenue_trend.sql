SELECT date, revenue,
       sum(revenue) OVER (ORDER BY date RANGE INTERVAL 6 DAYS PRECEDING) AS revenue_7d,
       sum(revenue) OVER (PARTITION BY date_trunc('month', date) ORDER BY date) AS month_to_date,
       sum(revenue) OVER (
           ORDER BY date RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 7 DAYS PRECEDING
       ) AS week_earlier
FROM (SELECT date, coalesce(sum(amount), 0) AS revenue
      FROM order_amounts WHERE date IS NOT NULL GROUP BY date)

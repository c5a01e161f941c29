SELECT basket_size, count(*) AS order_count, count(*) / sum(count(*)) OVER () AS share,
       avg(amount) AS average_amount
FROM (SELECT order_id, amount, count(id) AS basket_size
      FROM order_amounts LEFT JOIN current_items USING (order_id) GROUP BY ALL)
GROUP BY basket_size

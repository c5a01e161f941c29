SELECT department, sum(part) AS revenue, count(DISTINCT order_id) AS order_count
FROM (SELECT order_id, department, amount / count(*) OVER (PARTITION BY order_id) AS part
      FROM order_amounts LEFT JOIN department_items USING (order_id)
      WHERE amount IS NOT NULL)
GROUP BY department

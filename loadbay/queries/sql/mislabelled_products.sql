SELECT product_id, department_id, department, usual_department
FROM current_products
JOIN (SELECT department_id, department AS usual_department
      FROM current_products WHERE department IS NOT NULL
      GROUP BY department_id, department
      QUALIFY 1 = row_number() OVER (PARTITION BY department_id ORDER BY count(*) DESC, department)
) USING (department_id)
WHERE department IS DISTINCT FROM usual_department

SELECT department,
       CAST(row_number() OVER (PARTITION BY department ORDER BY item_count DESC, product_id)
            AS INTEGER) AS rank,
       product_id, product_name, item_count,
       item_count / sum(item_count) OVER (PARTITION BY department) AS share
FROM current_products
JOIN (SELECT product_id, count(*) AS item_count FROM current_items GROUP BY ALL) USING (product_id)
WHERE department IS NOT NULL
QUALIFY rank <= 10

WITH RECURSIVE held(order_id, products, basket_count) AS (
    SELECT order_id, [product_id], baskets
    FROM basket_lines JOIN product_baskets USING (product_id)
    WHERE baskets >= 10
    UNION ALL
    SELECT * FROM (
        SELECT order_id, list_append(products, product_id),
               count(*) OVER (PARTITION BY products, product_id) AS n
        FROM held JOIN basket_lines USING (order_id)
        WHERE product_id > products[-1]
    ) WHERE n >= 10
)
SELECT DISTINCT products, CAST(len(products) AS INTEGER) AS set_size, basket_count
FROM held
WHERE len(products) >= 2

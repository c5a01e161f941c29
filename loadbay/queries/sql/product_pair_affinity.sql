SELECT product_a, product_b, together,
       together / baskets_a AS confidence_ab, together / baskets_b AS confidence_ba,
       together * (SELECT count(DISTINCT order_id) FROM basket_lines) / (baskets_a * baskets_b)
           AS lift
FROM product_pairs
WHERE together >= 5

WITH RECURSIVE links AS (
    SELECT unnest([product_a, product_b]) AS product_id, unnest([product_b, product_a]) AS partner
    FROM product_pairs
    WHERE together >= 5 AND together * 10 >= baskets_a + baskets_b - together
),
reachable(origin, product_id) AS (
    SELECT product_id, product_id FROM product_baskets
    UNION
    SELECT origin, partner FROM reachable JOIN links USING (product_id)
)
SELECT origin AS product_id, min(reachable.product_id) AS group_id, count(*) AS group_size
FROM reachable
GROUP BY origin

WITH value_counts AS (
    SELECT column_name, value, count(*) AS n
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM current_items)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL
)
SELECT column_name,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS row_count,
       coalesce(max(n) FILTER (value IS NULL), 0) AS null_count,
       count(value) AS distinct_count,
       coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count
FROM unnest(['id', 'order_id', 'user_id', 'days_since_prior_order', 'product_id',
             'add_to_cart_order', 'reordered', 'order_timestamp', 'date']) AS names(column_name)
LEFT JOIN value_counts USING (column_name)
GROUP BY column_name

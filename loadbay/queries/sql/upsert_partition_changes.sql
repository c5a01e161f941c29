WITH movements AS (
    SELECT date, 'before' AS kind FROM stored_orders
    UNION ALL
    SELECT date, 'after' FROM merged_orders
    UNION ALL
    SELECT fresh.date, CASE WHEN kept.order_id IS NULL THEN 'inserted'
                            WHEN kept.date IS DISTINCT FROM fresh.date THEN 'in' ELSE 'updated' END
    FROM current_orders AS fresh LEFT JOIN stored_orders AS kept ON kept.order_id = fresh.order_id
    UNION ALL
    SELECT kept.date, 'out'
    FROM current_orders AS fresh JOIN stored_orders AS kept USING (order_id)
    WHERE kept.date IS DISTINCT FROM fresh.date
)
SELECT date,
       count(*) FILTER (kind = 'before') AS rows_before,
       count(*) FILTER (kind = 'after') AS rows_after,
       count(*) FILTER (kind = 'inserted') AS inserted,
       count(*) FILTER (kind = 'updated') AS updated,
       count(*) FILTER (kind = 'in') AS moved_in,
       count(*) FILTER (kind = 'out') AS moved_out,
       CASE WHEN rows_before = 0 THEN 'created' WHEN rows_after = 0 THEN 'dropped'
            WHEN inserted + updated + moved_in + moved_out = 0 THEN 'untouched'
            ELSE 'rewritten' END AS action
FROM movements
GROUP BY date

WITH states AS (
    SELECT known_on, date, total_amount
    FROM order_rows
    JOIN (SELECT DISTINCT CAST(arrived_at AS DATE) AS known_on FROM order_rows)
        ON CAST(arrived_at AS DATE) <= known_on
    WHERE order_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY known_on, order_id ORDER BY arrived_at DESC, file_id DESC, row_no)
)
SELECT known_on, date, count(*) AS order_count,
       coalesce(sum(total_amount) FILTER (isfinite(total_amount)), 0) AS revenue
FROM states
GROUP BY ALL

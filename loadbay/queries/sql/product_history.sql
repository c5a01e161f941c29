WITH versions AS (
    SELECT *, (department_id, department, product_name) AS content
    FROM product_rows WHERE product_id <> ''
    QUALIFY 1 = row_number() OVER (
        PARTITION BY product_id, arrived_at ORDER BY file_id DESC, row_no)
),
changes AS (
    SELECT * FROM versions
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY product_id ORDER BY arrived_at)
)
SELECT product_id, department_id, department, product_name, arrived_at AS valid_from,
       lead(arrived_at) OVER (PARTITION BY product_id ORDER BY arrived_at) AS valid_to
FROM changes

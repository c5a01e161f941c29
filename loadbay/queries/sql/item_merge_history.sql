WITH files AS (
    SELECT file_id, min(arrived_at) AS arrived_at,
           row_number() OVER (ORDER BY min(arrived_at), file_id) - 1 AS version
    FROM item_rows GROUP BY file_id
),
members AS (
    SELECT file_id, id,
           version = min(version) OVER (PARTITION BY id) AS is_first,
           version = max(version) OVER (PARTITION BY id) AS is_last
    FROM (SELECT DISTINCT file_id, id FROM item_rows WHERE id IS NOT NULL)
    JOIN files USING (file_id)
)
SELECT file_id, arrived_at, version, count(id) AS source_rows,
       count(*) FILTER (is_first) AS inserted, count(*) FILTER (NOT is_first) AS updated,
       CAST(sum(inserted) OVER (ORDER BY version) AS BIGINT) AS table_rows,
       count(*) FILTER (is_last) AS still_current
FROM files LEFT JOIN members USING (file_id)
GROUP BY file_id, arrived_at, version

-- The findings for the enclosing statement's `versions` and `marks`.
SELECT
    row_key,
    max(changed_at) FILTER (side = 'scoped') AS source_time,
    max(changed_at) FILTER (side = 'target') AS target_time,
    count(*) FILTER (side = 'target') AS target_rows,
    CASE
        WHEN target_rows = count(*) THEN 'deleted'
        WHEN NOT bool_or(side = 'scoped') THEN 'out_of_scope'
        WHEN target_rows = 0 THEN 'missing'
        WHEN target_rows > 1 THEN 'doubled'
        WHEN source_time > coalesce(target_time, '-infinity') THEN 'stale'
        ELSE 'current'
    END AS finding,
    finding IN ('missing', 'stale')
        AND (coalesce(source_time, '-infinity') <= (SELECT mark FROM marks)) IS TRUE AS behind_mark
FROM versions
WHERE row_key IS NOT NULL
GROUP BY row_key

WITH firsts AS (
    SELECT object_key, code, epoch_us(min(changed_at)) AS reached
    FROM ${status_changes}
    WHERE is_set
    GROUP BY object_key, code
),
routes AS (
    SELECT string_agg(code, '>' ORDER BY reached, code) AS route,
        (max(reached) - min(reached)) / 86400e6 AS span
    FROM firsts
    GROUP BY object_key
)
SELECT route, count(*) AS objects, median(span) AS median_days
FROM routes
GROUP BY route

WITH steps AS (
    SELECT
        object_key,
        lag(code) OVER in_order AS from_code,
        code AS to_code,
        epoch_us(changed_at) - epoch_us(lag(changed_at) OVER in_order) AS waited
    FROM (SELECT DISTINCT * FROM ${status_changes} WHERE is_set)
    WINDOW in_order AS (PARTITION BY object_key ORDER BY changed_at, code)
)
SELECT from_code, to_code, count(*) AS transitions, count(DISTINCT object_key) AS objects,
    avg(waited) / 3600e6 AS mean_hours
FROM steps
WHERE from_code IS NOT NULL
GROUP BY from_code, to_code

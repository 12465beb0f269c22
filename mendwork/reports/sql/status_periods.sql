WITH moments AS (
    SELECT object_key, code, changed_at, bool_and(is_set) AS active
    FROM ${status_changes}
    GROUP BY object_key, code, changed_at
),
switches AS (
    SELECT *
    FROM moments
    QUALIFY active <> lag(active, 1, FALSE) OVER (PARTITION BY object_key, code ORDER BY changed_at)
)
SELECT
    object_key,
    code,
    changed_at AS active_from,
    lead(changed_at) OVER (PARTITION BY object_key, code ORDER BY changed_at) AS active_to
FROM switches
QUALIFY active

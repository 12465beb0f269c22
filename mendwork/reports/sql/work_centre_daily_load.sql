WITH calendar AS (
    SELECT midnight, midnight + INTERVAL 1 DAY AS next_midnight
    FROM range(TIMESTAMP '2021-07-01', TIMESTAMP '2024-07-01', INTERVAL 1 DAY) AS days(midnight)
),
shares AS (
    SELECT
        ct,
        CAST(midnight AS DATE) AS work_day,
        trabalho,
        epoch_us(least(data_fim, next_midnight)) - epoch_us(greatest(data_inicio, midnight))
            AS part,
        epoch_us(data_fim) - epoch_us(data_inicio) AS whole
    FROM ${distinct_operations}
    JOIN calendar ON data_inicio < next_midnight AND data_fim >= midnight
    WHERE ct IS NOT NULL AND trabalho > 0 AND isfinite(trabalho) AND data_fim >= data_inicio
)
SELECT ct, work_day, count(*) AS operation_count,
    sum(trabalho * if(whole = 0, 1, part / whole)) AS planned_hours
FROM shares
WHERE part > 0 OR whole = 0
GROUP BY ct, work_day

WITH aged AS (
    SELECT cod_plat, due_at, DATE '2024-07-01' - CAST(due_at AS DATE) AS age
    FROM ${task_deadlines}
    WHERE numero_objeto IN (SELECT numero_objeto FROM ${classified_tasks} WHERE pend = 1)
)
SELECT
    cod_plat,
    CASE
        WHEN age > 360 THEN 'over_360'
        WHEN age > 90 THEN '91-360'
        WHEN age > 30 THEN '31-90'
        WHEN age > 0 THEN '1-30'
        WHEN age <= 0 THEN 'not_due'
        ELSE 'no_due_date'
    END AS age_band,
    count(*) AS task_count,
    min(due_at) AS oldest_due
FROM aged
GROUP BY cod_plat, age_band

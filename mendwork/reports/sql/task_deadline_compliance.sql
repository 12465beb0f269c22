SELECT
    cod_plat,
    CAST(date_trunc('month', due_at) AS DATE) AS due_month,
    count(*) FILTER (msuc <= due_at) AS on_time,
    count(*) FILTER (msuc > due_at) AS late,
    count(*) FILTER (msuc IS NULL AND coalesce(canc, elim) IS NOT NULL) AS withdrawn,
    count(*) FILTER (coalesce(msuc, canc, elim) IS NULL) AS still_open,
    on_time / nullif(on_time + late + still_open, 0) AS on_time_share
FROM ${task_deadlines}
WHERE due_at < TIMESTAMP '2024-07-01'
GROUP BY cod_plat, due_month

WITH classified(entity, stage, pend, quit, canc) AS (
    SELECT 'task', sit_medida, pend, quit, canc FROM ${task_stage_board}
    UNION ALL
    SELECT 'notification', sit_notas, pend, quit, canc FROM ${notification_stage_board}
)
SELECT
    entity,
    stage,
    count(*) AS records,
    count(*) FILTER (pend = 1) AS pending,
    count(*) FILTER (quit = 1) AS settled,
    count(*) FILTER (canc = 1) AS cancelled
FROM classified
GROUP BY entity, stage

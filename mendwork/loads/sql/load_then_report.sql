WITH loaded AS ${sync_status_history},
after_load AS (WITH status_history AS (FROM loaded) SELECT * FROM ${task_due_dates}),
before_load AS (WITH status_history AS (FROM history_target) SELECT * FROM ${task_due_dates})
SELECT after_load.*, before_load.dt_venc AS due_before_load
FROM after_load
JOIN before_load USING (numero_objeto)

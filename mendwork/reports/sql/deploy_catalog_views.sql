WITH loaded_history AS ${sync_status_history},
loaded_text AS ${sync_task_text}
FROM (
    WITH status_history AS (FROM loaded_history), task_text AS (FROM loaded_text)
    SELECT * FROM ${view_tasks}
)

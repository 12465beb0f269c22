SELECT 'view_task_detail' AS view_name, 43 AS column_count, count(*) AS row_count,
    CAST(NULL AS BIGINT) AS unclassified_rows
FROM ${view_task_detail}
UNION ALL
SELECT 'view_tasks', 30, count(*), count(*) FILTER (sit_medida = 'Verificar')
FROM ${view_tasks}
UNION ALL
SELECT 'view_notifications', 31, count(*), count(*) FILTER (sit_notas = 'VERIFICAR')
FROM ${view_notifications}
UNION ALL
SELECT 'view_work_orders', 25, count(*), count(*) FILTER (sit_ordem = 'Verificar')
FROM ${view_work_orders}
UNION ALL
SELECT 'view_operations', 25, count(*), NULL
FROM ${view_operations}

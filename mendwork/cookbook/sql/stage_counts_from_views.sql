SELECT 'tasks' AS report, cod_plat, sit_medida AS stage, count(*) AS row_count
FROM ${view_tasks}
GROUP BY ALL
UNION ALL
SELECT 'notifications', cod_plat, sit_notas, count(*) FROM ${view_notifications} GROUP BY ALL
UNION ALL
SELECT 'orders', * FROM ${order_stage_by_site}

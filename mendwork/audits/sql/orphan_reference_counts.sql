WITH links(link, parent) AS (
    VALUES ('task_notification', 'notification'), ('history_task', 'task'), ('text_task', 'task'),
        ('task_order', 'order'), ('notification_order', 'order'), ('operation_order', 'order'),
        ('notification_equipment', 'equipment'), ('equipment_location', 'location')
),
children(link, spelling) AS (
    SELECT 'task_notification', numero_nota FROM tasks
    UNION ALL SELECT 'history_task', hiso_cd_objeto FROM status_history
    UNION ALL SELECT 'text_task', telo_cd_objeto FROM task_text
    UNION ALL SELECT 'task_order', numero_ordem_manuntecao FROM tasks
    UNION ALL SELECT 'notification_order', ordem FROM notifications
    UNION ALL SELECT 'operation_order', ordem FROM order_operations
    UNION ALL SELECT 'notification_equipment', equipamento FROM notifications
    UNION ALL SELECT 'equipment_location', loin_nm_local_instalacao FROM equipment_source
),
parents(parent, spelling) AS (
    SELECT 'notification', nota FROM notifications
    UNION ALL SELECT 'task', numero_objeto FROM tasks
    UNION ALL SELECT 'order', ordem FROM work_orders
    UNION ALL SELECT 'equipment', equi_cd_equipamento FROM equipment_source
    UNION ALL SELECT 'location', loin_nm_local_instalacao FROM location_source
)
SELECT
    links.link,
    count(c.id) AS child_rows,
    count(*) FILTER (c.id = '') AS blank_rows,
    count(*) FILTER (c.id <> '' AND p.id IS NULL) AS orphan_rows,
    count(DISTINCT c.id) FILTER (c.id <> '' AND p.id IS NULL) AS orphan_keys
FROM links
LEFT JOIN (SELECT link, coalesce(replace(spelling, ' ', ''), '') AS id FROM children) c
    ON c.link = links.link
LEFT JOIN (SELECT DISTINCT parent, replace(spelling, ' ', '') AS id FROM parents) p
    ON p.parent = links.parent AND p.id = c.id
GROUP BY links.link

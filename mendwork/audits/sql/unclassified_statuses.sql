WITH leftovers(entity, system_status, user_status) AS (
    SELECT 'task', texto_status_sistema, texto_status_usuario
    FROM ${reported_tasks}
    JOIN ${classified_tasks} USING (numero_objeto)
    WHERE sit_medida = 'Verificar'
    UNION ALL
    SELECT 'notification', status_sistema, status_usuario
    FROM ${classified_notifications}
    WHERE tipo_nota <> 'ZR' AND sit_notas = 'VERIFICAR'
    UNION ALL
    SELECT 'order', status_sistema_ordem, status_usuario_ordem
    FROM ${classified_orders}
    WHERE sit_ordem = 'Verificar'
)
SELECT *, count(*) AS row_count FROM leftovers GROUP BY ALL

WITH statuses(entity, packed) AS (
    SELECT 'task', concat(texto_status_sistema, ' ', texto_status_usuario) FROM tasks
    UNION ALL
    SELECT 'notification', concat(status_sistema, ' ', status_usuario) FROM notifications
    UNION ALL
    SELECT 'order', concat(status_sistema_ordem, ' ', status_usuario_ordem) FROM work_orders
),
codes AS (SELECT DISTINCT entity, unnest(regexp_extract_all(packed, '[^ ]+')) AS code FROM statuses)
SELECT
    entity,
    code,
    count(*) FILTER (list_contains(string_split(packed, ' '), code)) AS rows_with_code,
    count(*) - rows_with_code AS hidden_matches
FROM codes
JOIN statuses USING (entity)
WHERE contains(packed, code)
GROUP BY entity, code

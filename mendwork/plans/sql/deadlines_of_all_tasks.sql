SELECT
    t.numero_objeto,
    m.* EXCLUDE (object_key),
    m.ph + to_days((
        SELECT min(allowed)
        FROM (VALUES ('A', 0), ('B', 90), ('C', 360), ('D', 720)) AS priorities(letter, allowed)
        WHERE contains(t.codigo_code_medida, letter)
    )) AS due_at,
    coalesce(m.msuc, m.canc, m.elim) AS closed_at
FROM (SELECT DISTINCT * FROM tasks) t
LEFT JOIN ${status_milestones} m ON m.object_key = rtrim(t.numero_objeto, ' ')

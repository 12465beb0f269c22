SELECT numero_objeto, ph, msuc, elim, canc
FROM tasks
LEFT JOIN ${status_milestones} ON object_key = rtrim(numero_objeto, ' ')

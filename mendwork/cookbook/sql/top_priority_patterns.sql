SELECT numero_objeto, contains(codigo_code_medida, 'A') AS is_top_priority,
    NOT is_top_priority AS can_wait
FROM tasks

SELECT numero_objeto, replace(numero_objeto, ' ', '') AS object_key FROM tasks

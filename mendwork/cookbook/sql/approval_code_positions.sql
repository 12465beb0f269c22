SELECT numero_objeto, CAST(strpos(texto_status_usuario, 'PH') AS INTEGER) AS approval_position
FROM tasks

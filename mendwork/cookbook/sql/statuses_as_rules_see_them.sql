SELECT numero_objeto, texto_status_sistema || ' ' || texto_status_usuario AS status FROM tasks

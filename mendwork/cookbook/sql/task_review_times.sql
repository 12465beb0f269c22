SELECT numero_objeto, data_criacao + INTERVAL 90 DAY AS review_at FROM tasks

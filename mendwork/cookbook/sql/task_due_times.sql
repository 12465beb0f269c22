SELECT DISTINCT numero_objeto, codigo_code_medida, ph, due_at
FROM tasks
JOIN ${deadlines_of_all_tasks} USING (numero_objeto)

SELECT numero_objeto, sit_medida FROM tasks JOIN ${classified_tasks} USING (numero_objeto)

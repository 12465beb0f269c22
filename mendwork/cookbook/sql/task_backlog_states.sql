SELECT numero_objeto, pend, quit, canc FROM tasks JOIN ${classified_tasks} USING (numero_objeto)

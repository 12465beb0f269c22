SELECT * FROM ${reported_tasks} JOIN ${deadlines_of_all_tasks} USING (numero_objeto)

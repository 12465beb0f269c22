SELECT numero_objeto, numero_nota, sit_medida, pend, quit, canc
FROM ${reported_tasks}
JOIN ${classified_tasks} USING (numero_objeto)

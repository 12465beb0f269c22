SELECT numero_objeto, msuc, canc, elim, closed_at FROM ${deadlines_of_all_tasks}

SELECT numero_objeto, status FROM ${labelled_tasks}

SELECT numero_objeto, nota_nr FROM ${labelled_tasks}

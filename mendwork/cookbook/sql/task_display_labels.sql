SELECT numero_objeto, cod_resp, status FROM ${labelled_tasks}

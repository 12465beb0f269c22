SELECT * FROM ${tasks_in_scope}

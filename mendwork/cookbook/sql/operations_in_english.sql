SELECT ordem AS order_number, operacao AS step, ct AS work_centre, executantes AS crew,
    trabalho AS planned_hours, trabalho_real AS actual_hours
FROM order_operations

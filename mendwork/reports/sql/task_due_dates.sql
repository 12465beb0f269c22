SELECT numero_objeto, ph AS dt_ph, msuc AS dt_msuc, elim AS dt_elim, canc AS dt_canc,
    due_at AS dt_venc, closed_at AS dt_encerramento
FROM ${task_deadlines}

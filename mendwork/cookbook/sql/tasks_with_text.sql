SELECT numero_objeto, telo_qn_linha, telo_tx_linha
FROM tasks
LEFT JOIN task_text ON rtrim(telo_cd_objeto, ' ') = rtrim(numero_objeto, ' ')

SELECT telo_cd_objeto, telo_qn_linha, trim(telo_tx_linha, ' ') AS line FROM task_text

SELECT h.*
FROM status_history h
JOIN ${load_marks} marks ON marks.history IS NULL OR hiso_df_atualizacao_ods >= marks.history

SELECT x.*
FROM ${text_in_scope} x
JOIN ${load_marks} marks ON marks.long_text IS NULL OR telo_df_atualizacao_ods > marks.long_text

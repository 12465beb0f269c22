SELECT l.*
FROM ${locations_in_scope} l
JOIN ${load_marks} marks ON marks.locations IS NULL OR loin_df_atualizacao_ods > marks.locations

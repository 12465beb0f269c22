SELECT e.*
FROM equipment_source e
JOIN ${load_marks} marks ON marks.equipment IS NULL OR equi_df_atualizacao_ods > marks.equipment

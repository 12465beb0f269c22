SELECT equi_cd_equipamento, strftime(equi_df_atualizacao_ods, '%Y-%m-%d %H:%M:%S') AS changed_at
FROM equipment_source

SELECT
    nota,
    equi_df_atualizacao_ods AS version_time,
    loin_nm_local_instalacao AS equipment_path,
    equi_in_criticidade AS criticality,
    equipment_path = local_instalacao AS same_location
FROM notifications
LEFT JOIN equipment_source
    ON equi_cd_equipamento = equipamento AND equi_df_atualizacao_ods <= data_criacao
QUALIFY row_number() OVER (
    PARTITION BY nota ORDER BY version_time DESC, equipment_path DESC, criticality DESC
) = 1

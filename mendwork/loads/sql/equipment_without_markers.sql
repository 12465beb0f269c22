SELECT
    nullif(equi_cd_equipamento, 'Null') AS equi_cd_equipamento,
    nullif(loin_nm_local_instalacao, 'Null') AS loin_nm_local_instalacao,
    nullif(equi_tx_descricao, 'Null') AS equi_tx_descricao,
    nullif(equi_cd_superior, 'Null') AS equi_cd_superior,
    nullif(equi_cd_classe, 'Null') AS equi_cd_classe,
    nullif(equi_nm_fabricante, 'Null') AS equi_nm_fabricante,
    nullif(equi_in_criticidade, 'Null') AS equi_in_criticidade,
    equi_vl_aquisicao,
    nullif(equi_an_construcao, 'Null') AS equi_an_construcao,
    nullif(equi_dt_inicio_operacao, 'Null') AS equi_dt_inicio_operacao,
    equi_df_atualizacao_ods
FROM ${equipment_without_nan}

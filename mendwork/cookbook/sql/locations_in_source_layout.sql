SELECT loin_nm_local_instalacao, loin_tx_descricao, loin_cd_categoria, loin_cd_centro_planejamento,
    loin_tx_status, loin_df_atualizacao_ods
FROM location_target

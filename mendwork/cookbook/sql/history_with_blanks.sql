SELECT
    coalesce(COLUMNS(['hiso_cd_objeto', 'hiso_cd_status_objeto']), '') AS "\0",
    hiso_qn_modificacao_status,
    coalesce(COLUMNS('.*(?:tipo_status|_tx_|usuario).*'), '') AS "\0",
    hiso_dt_modificacao_status,
    coalesce(hiso_cd_transacao_sap, '') AS hiso_cd_transacao_sap,
    hiso_in_status_inativo,
    coalesce(COLUMNS(['hiso_in_tipo_modificacao', 'hiso_cd_tipo_objeto_text_longo']), '') AS "\0",
    hiso_df_atualizacao_staging,
    hiso_df_atualizacao_ods
FROM status_history

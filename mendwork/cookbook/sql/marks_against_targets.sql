SELECT
    unnest(['EQUIPAMENTO', 'LOCAL_INSTALACAO', 'HISTORICO_STATUS_MEDIDA']) AS nome_tabela,
    unnest([
        (SELECT max(equi_df_atualizacao_ods) FROM equipment_target),
        (SELECT max(loin_df_atualizacao_ods) FROM location_target),
        (SELECT max(hiso_df_atualizacao_ods) FROM history_target)
    ]) AS newest_stored,
    unnest([equipment, locations, history]) AS mark
FROM ${load_marks}

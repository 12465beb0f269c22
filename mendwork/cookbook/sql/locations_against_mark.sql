SELECT loin_nm_local_instalacao, max(loin_df_atualizacao_ods) AS newest_change,
    (SELECT locations FROM ${load_marks}) AS mark
FROM location_source
GROUP BY loin_nm_local_instalacao

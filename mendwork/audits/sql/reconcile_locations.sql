WITH marks(mark) AS (SELECT locations FROM ${load_marks}),
versions(row_key, changed_at, side) AS (
    SELECT loin_nm_local_instalacao, loin_df_atualizacao_ods,
        if(left(loin_nm_local_instalacao, 6) IN ${configured_sites}, 'scoped', 'other')
    FROM location_source
    UNION ALL
    SELECT loin_nm_local_instalacao, loin_df_atualizacao_ods, 'target' FROM location_target
)
SELECT * RENAME (row_key AS loin_nm_local_instalacao) FROM ${reconciled_keys}

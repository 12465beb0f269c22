WITH marks(mark) AS (SELECT equipment FROM ${load_marks}),
versions(row_key, changed_at, side) AS (
    SELECT equi_cd_equipamento, equi_df_atualizacao_ods,
        if(left(loin_nm_local_instalacao, 6) IN ${configured_sites}, 'scoped', 'other')
    FROM equipment_source
    UNION ALL
    SELECT equi_cd_equipamento, equi_df_atualizacao_ods, 'target' FROM equipment_target
)
SELECT * RENAME (row_key AS equi_cd_equipamento) FROM ${reconciled_keys}

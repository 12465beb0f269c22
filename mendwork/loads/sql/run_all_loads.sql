WITH runs(nome_tabela, old_mark, newest, keys_updated, rows_before, target_rows) AS (
    SELECT
        'EQUIPAMENTO',
        (SELECT equipment FROM ${load_marks}),
        max(e.equi_df_atualizacao_ods),
        count(DISTINCT t.equi_cd_equipamento),
        (SELECT count(*) FROM equipment_target),
        (SELECT count(*) FROM ${sync_equipment})
    FROM ${extracted_equipment} e
    LEFT JOIN equipment_target t ON t.equi_cd_equipamento = e.equi_cd_equipamento
    WHERE e.equi_cd_equipamento IS NOT NULL
    UNION ALL
    SELECT
        'LOCAL_INSTALACAO',
        (SELECT locations FROM ${load_marks}),
        max(l.loin_df_atualizacao_ods),
        count(DISTINCT t.loin_nm_local_instalacao),
        (SELECT count(*) FROM location_target),
        (SELECT count(*) FROM ${sync_locations})
    FROM ${extracted_locations} l
    LEFT JOIN location_target t ON t.loin_nm_local_instalacao = l.loin_nm_local_instalacao
    UNION ALL
    SELECT
        'HISTORICO_STATUS_MEDIDA',
        (SELECT history FROM ${load_marks}),
        max(hiso_df_atualizacao_ods),
        0,
        (SELECT count(*) FROM history_target),
        (SELECT count(*) FROM ${sync_status_history})
    FROM ${extracted_history}
    UNION ALL
    SELECT
        'TEXTO_LONGO_MEDIDA',
        (SELECT long_text FROM ${load_marks}),
        max(telo_df_atualizacao_ods),
        0,
        0,
        count(*)
    FROM ${extracted_text}
)
SELECT nome_tabela, old_mark, greatest(old_mark, newest) AS new_mark,
    target_rows - rows_before AS rows_added, keys_updated, target_rows
FROM runs

WITH sites AS (SELECT CAST(code AS VARCHAR) FROM range(900024, 900028) AS codes(code)),
marks AS (
    SELECT
        name,
        (SELECT max(ultima_atualizacao) FROM sync_control WHERE nome_tabela = name) AS regular_mark,
        (SELECT max(ultima_atualizacao) FROM sync_control WHERE nome_tabela = name || '_NOVOS')
            AS mark
    FROM unnest(
        ['EQUIPAMENTO', 'LOCAL_INSTALACAO', 'HISTORICO_STATUS_MEDIDA', 'TEXTO_LONGO_MEDIDA']
    ) AS loads(name)
),
scope AS (
    SELECT replace(t.numero_objeto, ' ', '') AS object_key
    FROM tasks t
    JOIN notifications n ON n.nota = t.numero_nota
    WHERE n.tipo_nota = 'ZR' AND left(n.local_instalacao, 6) IN (FROM sites)
),
equipment AS (
    SELECT equi_cd_equipamento, max(equi_df_atualizacao_ods) AS changed_at
    FROM equipment_source
    JOIN marks ON name = 'EQUIPAMENTO' AND (mark IS NULL OR equi_df_atualizacao_ods > mark)
    WHERE equi_cd_equipamento IS NOT NULL AND left(loin_nm_local_instalacao, 6) IN (FROM sites)
    GROUP BY ALL
),
locations AS (
    SELECT loin_nm_local_instalacao, max(loin_df_atualizacao_ods) AS changed_at
    FROM location_source
    JOIN marks ON name = 'LOCAL_INSTALACAO' AND (mark IS NULL OR loin_df_atualizacao_ods > mark)
    WHERE left(loin_nm_local_instalacao, 6) IN (FROM sites)
    GROUP BY ALL
),
history AS (
    SELECT h.* EXCLUDE (object_key)
    FROM ${history_as_stored} h
    JOIN scope USING (object_key)
    JOIN marks ON name = 'HISTORICO_STATUS_MEDIDA'
        AND (mark IS NULL OR hiso_df_atualizacao_ods >= mark)
),
lines AS (
    SELECT telo_df_atualizacao_ods AS changed_at
    FROM task_text
    JOIN scope ON object_key = replace(telo_cd_objeto, ' ', '')
    JOIN marks ON name = 'TEXTO_LONGO_MEDIDA' AND (mark IS NULL OR telo_df_atualizacao_ods > mark)
),
runs(name, newest, rows_before, rows_added, rows_updated) AS (
    SELECT
        'EQUIPAMENTO',
        (SELECT max(changed_at) FROM equipment),
        (SELECT count(*) FROM equipment_target),
        (SELECT count(*) FROM equipment ANTI JOIN equipment_target USING (equi_cd_equipamento)),
        count(*) FILTER (equi_df_atualizacao_ods IS NULL OR equi_df_atualizacao_ods <= changed_at)
    FROM equipment JOIN equipment_target USING (equi_cd_equipamento)
    UNION ALL
    SELECT
        'LOCAL_INSTALACAO',
        (SELECT max(changed_at) FROM locations),
        (SELECT count(*) FROM location_target),
        (SELECT count(*) FROM locations ANTI JOIN location_target USING (loin_nm_local_instalacao)),
        count(*)
    FROM locations JOIN location_target USING (loin_nm_local_instalacao)
    UNION ALL
    SELECT
        'HISTORICO_STATUS_MEDIDA',
        (SELECT max(hiso_df_atualizacao_ods) FROM history),
        (SELECT count(*) FROM history_target),
        count(*),
        0
    FROM history taken ANTI JOIN history_target stored ON taken IS NOT DISTINCT FROM stored
    UNION ALL
    SELECT 'TEXTO_LONGO_MEDIDA', max(changed_at), 0, count(*), 0 FROM lines
)
SELECT name || '_NOVOS' AS nome_tabela, mark IS NULL AS full_load, rows_added, rows_updated,
    rows_before + rows_added AS target_rows, coalesce(newest, mark) AS new_mark, regular_mark
FROM runs
JOIN marks USING (name)

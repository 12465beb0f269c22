WITH marks AS (
    SELECT loads.nome_tabela, count(c.nome_tabela) AS control_rows, max(ultima_atualizacao) AS mark
    FROM (
        VALUES ('EQUIPAMENTO'), ('LOCAL_INSTALACAO'), ('HISTORICO_STATUS_MEDIDA'),
            ('TEXTO_LONGO_MEDIDA')
    ) AS loads(nome_tabela)
    LEFT JOIN sync_control c ON c.nome_tabela = loads.nome_tabela
    GROUP BY loads.nome_tabela
),
changes(load_name, changed_at) AS (
    SELECT 'EQUIPAMENTO', equi_df_atualizacao_ods FROM equipment_source
    UNION ALL SELECT 'LOCAL_INSTALACAO', loin_df_atualizacao_ods FROM location_source
    UNION ALL SELECT 'HISTORICO_STATUS_MEDIDA', hiso_df_atualizacao_ods FROM status_history
    UNION ALL SELECT 'TEXTO_LONGO_MEDIDA', telo_df_atualizacao_ods FROM task_text
)
SELECT
    nome_tabela,
    control_rows,
    mark,
    max(changed_at) AS newest_change,
    strftime(newest_change, '%Y-%m-%d %H:%M:%S') AS newest_change_text,
    count(*) FILTER (changed_at > coalesce(mark, '-infinity')) AS rows_after_mark,
    count(*) FILTER (changed_at = mark) AS rows_at_mark,
    count(load_name) - count(changed_at) AS rows_without_time
FROM marks
LEFT JOIN changes ON load_name = nome_tabela
GROUP BY nome_tabela, control_rows, mark

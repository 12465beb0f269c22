SELECT 'EQUIPAMENTO' AS nome_tabela, left(loin_nm_local_instalacao, 6) AS site, change_action
FROM ${equipment_change_set}
UNION ALL
SELECT
    'LOCAL_INSTALACAO',
    left(loin_nm_local_instalacao, 6),
    if(
        loin_nm_local_instalacao IN (SELECT loin_nm_local_instalacao FROM location_target),
        'update',
        'insert'
    )
FROM ${extracted_locations}
UNION ALL
SELECT 'HISTORICO_STATUS_MEDIDA', site, 'insert' FROM ${extracted_history}
UNION ALL
SELECT 'TEXTO_LONGO_MEDIDA', site, 'insert' FROM ${extracted_text}

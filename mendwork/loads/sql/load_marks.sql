SELECT
    max(ultima_atualizacao) FILTER (nome_tabela = 'EQUIPAMENTO') AS equipment,
    max(ultima_atualizacao) FILTER (nome_tabela = 'LOCAL_INSTALACAO') AS locations,
    max(ultima_atualizacao) FILTER (nome_tabela = 'HISTORICO_STATUS_MEDIDA') AS history,
    max(ultima_atualizacao) FILTER (nome_tabela = 'TEXTO_LONGO_MEDIDA') AS long_text
FROM sync_control

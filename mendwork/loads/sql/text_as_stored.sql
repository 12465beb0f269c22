SELECT * REPLACE (
    coalesce(telo_cd_objeto, '') AS telo_cd_objeto,
    coalesce(telo_cd_tabela_sap, '') AS telo_cd_tabela_sap,
    coalesce(telo_cd_tipo_texto, '') AS telo_cd_tipo_texto,
    coalesce(telo_tx_linha, '') AS telo_tx_linha
), replace(task_text.telo_cd_objeto, ' ', '') AS object_key
FROM task_text

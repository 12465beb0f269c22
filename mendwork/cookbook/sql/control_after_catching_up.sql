WITH moved AS (
    SELECT 'TEXTO_LONGO_MEDIDA' AS nome_tabela, max(telo_df_atualizacao_ods) AS ultima_atualizacao,
        'mendwork' AS usuario
    FROM ${extracted_text}
    HAVING ultima_atualizacao > (SELECT coalesce(long_text, '-infinity') FROM ${load_marks})
)
SELECT * FROM sync_control ANTI JOIN moved USING (nome_tabela)
UNION ALL
SELECT moved.* FROM moved LEFT JOIN sync_control USING (nome_tabela)

WITH lines AS (
    SELECT
        replace(telo_cd_objeto, ' ', '') AS object_key,
        telo_qn_linha,
        coalesce(telo_tx_linha, '') AS line,
        telo_df_atualizacao_ods AS changed_at
    FROM task_text
    WHERE object_key IS NOT NULL AND telo_qn_linha IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY object_key, telo_qn_linha ORDER BY changed_at DESC, line DESC
    ) = 1
)
SELECT
    object_key,
    count(*) AS line_count,
    string_agg(line, chr(10) ORDER BY telo_qn_linha) AS full_text,
    max(changed_at) AS last_change
FROM lines
GROUP BY object_key

SELECT DISTINCT * REPLACE (
    if(trim(hiso_in_status_inativo, ' ') = '', NULL, hiso_in_status_inativo)
        AS hiso_in_status_inativo,
    nullif(hiso_dt_modificacao_status, TIMESTAMP '1900-01-01') AS hiso_dt_modificacao_status,
    nullif(hiso_df_atualizacao_staging, TIMESTAMP '1900-01-01') AS hiso_df_atualizacao_staging,
    nullif(hiso_df_atualizacao_ods, TIMESTAMP '1900-01-01') AS hiso_df_atualizacao_ods
)
FROM history_target

WITH status_history AS (
    SELECT
        hiso_cd_objeto,
        upper(hiso_tx_breve_status) AS hiso_tx_breve_status,
        nullif(hiso_dt_modificacao_status, TIMESTAMP '1900-01-01') AS hiso_dt_modificacao_status,
        nullif(trim(hiso_in_status_inativo, ' '), '') AS hiso_in_status_inativo
    FROM history_target
)
SELECT * FROM ${status_milestones} WHERE object_key <> ''

SELECT
    rtrim(hiso_cd_objeto, ' ') AS object_key,
    rtrim(hiso_tx_breve_status, ' ') AS code,
    hiso_dt_modificacao_status AS changed_at,
    coalesce(trim(hiso_in_status_inativo, ' '), '') = '' AS is_set
FROM status_history
WHERE object_key IS NOT NULL AND code IS NOT NULL AND changed_at IS NOT NULL

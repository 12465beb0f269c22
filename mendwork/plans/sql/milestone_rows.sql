SELECT
    rtrim(hiso_cd_objeto, ' ') AS object_key,
    rtrim(hiso_tx_breve_status, ' ') AS code,
    hiso_dt_modificacao_status AS changed_at
FROM status_history
WHERE object_key IS NOT NULL
    AND code IN ('PH', 'MSUC', 'ELIM', 'CANC')
    AND hiso_in_status_inativo IS NULL

SELECT
    rtrim(hiso_cd_objeto, ' ') AS object_key,
    hiso_cd_status_objeto AS status_id,
    1 + lag(hiso_qn_modificacao_status, 1, 0) OVER (
        PARTITION BY object_key, status_id ORDER BY hiso_qn_modificacao_status
    ) AS first_missing,
    hiso_qn_modificacao_status - 1 AS last_missing
FROM status_history
WHERE object_key IS NOT NULL AND status_id IS NOT NULL AND hiso_qn_modificacao_status >= 1
QUALIFY first_missing <= last_missing

-- The history as a load stores it, and the key by which it meets its task.
SELECT
    * REPLACE (
        coalesce(hiso_cd_status_objeto, '') AS hiso_cd_status_objeto,
        coalesce(hiso_in_tipo_status_objeto, '') AS hiso_in_tipo_status_objeto,
        coalesce(hiso_tx_breve_status, '') AS hiso_tx_breve_status,
        coalesce(hiso_tx_completo_status, '') AS hiso_tx_completo_status,
        coalesce(hiso_cd_usuario_modificacao, '') AS hiso_cd_usuario_modificacao,
        coalesce(hiso_cd_transacao_sap, '') AS hiso_cd_transacao_sap,
        coalesce(hiso_in_tipo_modificacao, '') AS hiso_in_tipo_modificacao,
        coalesce(hiso_cd_tipo_objeto_text_longo, '') AS hiso_cd_tipo_objeto_text_longo
    ),
    rtrim(hiso_cd_objeto, ' ') AS object_key
FROM status_history

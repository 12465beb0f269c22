SELECT DISTINCT h.* EXCLUDE (site)
FROM ${history_in_scope} h
ANTI JOIN history_target t
    ON rtrim(t.hiso_cd_objeto, ' ') = rtrim(h.hiso_cd_objeto, ' ')
    AND coalesce(t.hiso_cd_status_objeto, '') = h.hiso_cd_status_objeto
    AND t.hiso_qn_modificacao_status IS NOT DISTINCT FROM h.hiso_qn_modificacao_status
WHERE (h.hiso_df_atualizacao_ods >= (SELECT history FROM ${load_marks})) IS NOT TRUE

WITH changes AS (
    SELECT
        rtrim(hiso_cd_objeto, ' ') AS object_key,
        hiso_cd_status_objeto AS status_id,
        hiso_qn_modificacao_status AS change_number,
        CAST(date_trunc('month', min(hiso_df_atualizacao_ods)) AS DATE) AS arrival_month
    FROM ${history_in_scope}
    GROUP BY ALL
),
counted AS (
    SELECT changes.*, count(hiso_cd_objeto) AS copies
    FROM changes
    LEFT JOIN history_target
        ON rtrim(hiso_cd_objeto, ' ') = object_key
        AND coalesce(hiso_cd_status_objeto, '') = status_id
        AND hiso_qn_modificacao_status IS NOT DISTINCT FROM change_number
    GROUP BY ALL
)
SELECT arrival_month, count(*) AS changes, count(*) FILTER (copies = 0) AS missing,
    count(*) FILTER (copies > 1) AS repeated
FROM counted
GROUP BY arrival_month

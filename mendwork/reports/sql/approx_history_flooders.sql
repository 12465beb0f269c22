-- The job only uses its summary to pick suspects, so its result is exact.
WITH named AS (
    SELECT
        unnest(['object', 'user', 'screen']) AS kind,
        rtrim(unnest([hiso_cd_objeto, hiso_cd_usuario_modificacao, hiso_cd_transacao_sap]), ' ')
            AS culprit
    FROM status_history
)
SELECT kind, culprit, count(*) AS estimated_rows
FROM named
WHERE culprit <> ''
GROUP BY kind, culprit
HAVING 100 * count(*) >= (SELECT count(*) FROM status_history)

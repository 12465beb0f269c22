WITH spelt AS (
    SELECT numero_objeto, replace(numero_objeto, ' ', '') AS spaceless,
        rtrim(numero_objeto, ' ') AS trimmed
    FROM ${reported_tasks}
),
counted AS (
    SELECT
        numero_objeto,
        (SELECT count(*) FROM status_history WHERE rtrim(hiso_cd_objeto, ' ') = spaceless)
            AS history_loaded,
        (SELECT count(*) FROM status_history WHERE rtrim(hiso_cd_objeto, ' ') = trimmed)
            AS history_reported,
        (SELECT count(*) FROM task_text WHERE replace(telo_cd_objeto, ' ', '') = spaceless)
            AS text_loaded,
        (SELECT count(*) FROM task_text WHERE rtrim(telo_cd_objeto, ' ') = trimmed) AS text_reported
    FROM spelt
)
SELECT * FROM counted WHERE history_loaded > history_reported OR text_loaded > text_reported

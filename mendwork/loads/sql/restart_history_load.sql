WITH loaded AS ${sync_status_history},
marks AS (
    SELECT history AS old_mark,
        greatest(history, (SELECT max(hiso_df_atualizacao_ods) FROM ${extracted_history}))
            AS new_mark
    FROM ${load_marks}
)
SELECT
    1 AS attempt,
    count(*) AS target_rows,
    count(DISTINCT history_target) AS distinct_rows,
    (SELECT old_mark FROM marks) AS mark
FROM history_target
UNION ALL
SELECT
    unnest([2, 3, 4]),
    (SELECT count(*) FROM loaded),
    (SELECT count(DISTINCT loaded) FROM loaded),
    unnest([old_mark, new_mark, new_mark])
FROM marks

WITH old_rows AS (
    SELECT *
    FROM status_history
    WHERE coalesce(hiso_df_atualizacao_ods, '-infinity') < (SELECT history FROM ${load_marks})
),
earlier AS (WITH status_history AS (FROM old_rows) SELECT * FROM ${status_milestones})
SELECT
    latest.*,
    CASE
        WHEN earlier.object_key IS NULL THEN 'insert'
        WHEN latest IS DISTINCT FROM earlier THEN 'update'
        ELSE 'keep'
    END AS refresh_action
FROM ${status_milestones} latest
LEFT JOIN earlier ON earlier.object_key = latest.object_key

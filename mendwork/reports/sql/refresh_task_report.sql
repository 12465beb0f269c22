WITH cutoff AS (SELECT TIMESTAMP '2024-06-24'),
changed_objects AS (
    SELECT rtrim(telo_cd_objeto, ' ') FROM task_text WHERE telo_df_atualizacao_ods >= (FROM cutoff)
    UNION
    SELECT rtrim(hiso_cd_objeto, ' ')
    FROM status_history
    WHERE hiso_df_atualizacao_ods >= (FROM cutoff)
),
inserted AS (SELECT nota FROM notifications WHERE data_hora_atualizacao_ods >= (FROM cutoff)),
updated AS (
    SELECT numero_nota
    FROM tasks
    WHERE data_hora_atualizacao_ods >= (FROM cutoff)
        OR rtrim(numero_objeto, ' ') IN (FROM changed_objects)
)
SELECT
    *,
    CASE
        WHEN nota_zr IN (FROM inserted) THEN 'insert'
        WHEN nota_zr IN (FROM updated) THEN 'update'
        ELSE 'keep'
    END AS refresh_action
FROM ${view_tasks}

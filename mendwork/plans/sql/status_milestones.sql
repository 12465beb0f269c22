SELECT
    object_key,
    max(changed_at) FILTER (code = 'PH') AS ph,
    max(changed_at) FILTER (code = 'MSUC') AS msuc,
    max(changed_at) FILTER (code = 'ELIM') AS elim,
    max(changed_at) FILTER (code = 'CANC') AS canc
FROM ${milestone_rows}
GROUP BY object_key

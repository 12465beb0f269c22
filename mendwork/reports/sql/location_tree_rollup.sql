WITH placed AS (
    SELECT local_instalacao AS path, nota, data_encerramento FROM notifications
    UNION ALL BY NAME
    SELECT loin_nm_local_instalacao AS path, equi_cd_equipamento
    FROM equipment_target
    WHERE equi_cd_equipamento IS NOT NULL
),
levelled AS (
    SELECT *, generate_subscripts(levels, 1) AS depth
    FROM (SELECT *, regexp_extract_all(path, '[^.]+') AS levels FROM placed)
)
SELECT
    array_to_string(levels[:depth], '.') AS node,
    CAST(depth AS INTEGER) AS depth,
    count(nota) AS notification_count,
    count(nota) FILTER (data_encerramento IS NULL) AS open_count,
    count(DISTINCT equi_cd_equipamento) AS equipment_count
FROM levelled
GROUP BY ALL

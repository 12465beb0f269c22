WITH spans AS (
    SELECT
        cod_plat,
        CAST(data_criacao AS DATE) AS opened_on,
        CAST(if(closed_at < data_criacao, data_criacao, closed_at) AS DATE) AS closed_on
    FROM ${task_deadlines}
    WHERE cod_plat IS NOT NULL AND data_criacao IS NOT NULL
),
moves AS (
    SELECT cod_plat, opened_on AS backlog_day, 1 AS change FROM spans
    UNION ALL
    SELECT cod_plat, closed_on, -1 FROM spans WHERE closed_on IS NOT NULL
    UNION ALL
    SELECT cod_plat, DATE '2021-07-01' + CAST(unnest(range(1096)) AS INTEGER), 0
    FROM (SELECT DISTINCT cod_plat FROM spans)
)
SELECT
    cod_plat,
    backlog_day,
    count(*) FILTER (change = 1) AS opened,
    count(*) FILTER (change = -1) AS closed,
    CAST(sum(sum(change)) OVER (PARTITION BY cod_plat ORDER BY backlog_day) AS BIGINT)
        AS open_at_end
FROM moves
GROUP BY cod_plat, backlog_day
QUALIFY backlog_day BETWEEN DATE '2021-07-01' AND DATE '2024-06-30'

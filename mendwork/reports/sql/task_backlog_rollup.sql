WITH placed AS (
    SELECT *, left(regexp_replace(local_instalacao, '^[^.]*\.', ''), 4) AS cod_sist
    FROM ${reported_tasks}
    JOIN ${classified_tasks} USING (numero_objeto)
)
SELECT
    CAST(2 - grouping(cod_plat) - grouping(cod_sist) AS INTEGER) AS rollup_level,
    cod_plat,
    cod_sist,
    count(*) AS task_count,
    count(*) FILTER (pend = 1) AS pending,
    count(*) FILTER (quit = 1) AS settled,
    count(*) FILTER (canc = 1) AS cancelled,
    count(*) FILTER (pend + quit + canc = 0) AS no_status
FROM placed
GROUP BY ROLLUP (cod_plat, cod_sist)

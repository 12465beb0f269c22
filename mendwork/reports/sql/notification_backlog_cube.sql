SELECT
    ['site_type', 'site', 'type', 'all'][1 + grouping(cod_plat, tipo_nota)] AS grouped_by,
    cod_plat,
    tipo_nota,
    count(*) AS total,
    count(*) FILTER (pend = 1) AS pending,
    count(*) FILTER (pend = 1 AND data_fim_desejado < TIMESTAMP '2024-07-01') AS overdue,
    count(*) FILTER (pend = 1 AND imed_pria = 1) AS urgent
FROM ${classified_notifications}
WHERE tipo_nota <> 'ZR'
GROUP BY CUBE (cod_plat, tipo_nota)
HAVING total > 0

WITH waiting AS (
    SELECT cod_plat, if(trim(ordem, ' ') <> '', ordem, NULL) AS ordem
    FROM ${classified_notifications}
    WHERE tipo_nota <> 'ZR' AND parada_ums = 1 AND NOT ended
),
steps AS (
    SELECT cod_plat,
        coalesce(trabalho, 0) - coalesce(trabalho_real, 0) AS hours_left
    FROM (SELECT DISTINCT * FROM waiting)
    JOIN ${distinct_operations} USING (ordem)
)
SELECT
    cod_plat,
    count(*) AS notification_count,
    count(*) - count(ordem) AS without_order,
    (SELECT count(*) FROM steps WHERE steps.cod_plat IS NOT DISTINCT FROM w.cod_plat)
        AS operation_count,
    (
        SELECT coalesce(sum(hours_left), 0)
        FROM steps
        WHERE steps.cod_plat IS NOT DISTINCT FROM w.cod_plat
            AND hours_left > 0
            AND NOT isnan(hours_left)
    ) AS remaining_hours
FROM waiting w
GROUP BY cod_plat

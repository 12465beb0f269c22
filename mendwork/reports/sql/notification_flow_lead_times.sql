WITH flow AS (
    SELECT
        left(n.local_instalacao, 6) AS cod_plat,
        CAST(date_trunc('month', n.data_criacao) AS DATE) AS created_month,
        o.ordem,
        (epoch_us(o.data_inicio_real) - epoch_us(n.data_criacao)) / 86400e6 AS to_start,
        (epoch_us(o.data_fim_real) - epoch_us(n.data_criacao)) / 86400e6 AS to_finish
    FROM notifications n
    LEFT JOIN ${current_orders} o ON o.ordem = n.ordem
    WHERE n.data_criacao IS NOT NULL
)
SELECT
    cod_plat,
    created_month,
    count(*) AS raised,
    count(ordem) AS with_order,
    count(*) FILTER (to_start >= 0) AS started,
    count(*) FILTER (to_finish >= 0) AS finished,
    median(to_start) FILTER (to_start >= 0) AS median_days_to_start,
    median(to_finish) FILTER (to_finish >= 0) AS median_days_to_finish
FROM flow
GROUP BY cod_plat, created_month

WITH ranked AS (
    SELECT
        left(local_instalacao, 6) AS cod_plat,
        equipamento,
        count(*) AS breakdowns,
        list(ordem) FILTER (trim(ordem, ' ') <> '') AS orders,
        row_number() OVER (PARTITION BY cod_plat ORDER BY count(*) DESC, equipamento) AS site_rank,
        count(*) / sum(count(*)) OVER (PARTITION BY cod_plat) AS site_share
    FROM ${breakdowns}
    WHERE local_instalacao IS NOT NULL
    GROUP BY cod_plat, equipamento
    QUALIFY site_rank <= 10
)
SELECT
    cod_plat,
    CAST(site_rank AS INTEGER) AS site_rank,
    equipamento,
    breakdowns,
    (
        SELECT coalesce(sum(trabalho_real), 0)
        FROM ${distinct_operations}
        WHERE list_contains(ranked.orders, ordem)
    ) AS actual_hours,
    site_share
FROM ranked

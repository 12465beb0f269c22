WITH planned AS (
    SELECT
        ct_responsavel,
        CAST(date_trunc('month', data_base_fim) AS DATE) AS planned_month,
        CAST(data_fim_real AS DATE) - CAST(data_base_fim AS DATE) AS delay
    FROM ${current_orders}
    WHERE data_base_fim < TIMESTAMP '2024-07-01'
        AND NOT regexp_matches(
            concat(status_sistema_ordem, ' ', status_usuario_ordem), 'NEXE|MREL|EXCL|SCAN|ELIM'
        )
)
SELECT
    ct_responsavel,
    planned_month,
    count(*) FILTER (delay <= 0) AS on_time,
    count(*) FILTER (delay > 0) AS late,
    count(*) - count(delay) AS unfinished,
    avg(delay) FILTER (delay > 0) AS mean_days_late
FROM planned
GROUP BY ct_responsavel, planned_month

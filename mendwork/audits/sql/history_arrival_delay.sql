WITH arrivals AS (
    SELECT CAST(hiso_df_atualizacao_ods AS DATE) AS arrival_day,
        epoch_us(hiso_df_atualizacao_ods) - epoch_us(hiso_dt_modificacao_status) AS delay
    FROM status_history
    WHERE delay IS NOT NULL
)
SELECT
    arrival_day,
    count(*) AS row_count,
    count(*) FILTER (delay > 24 * 3600e6) AS late_rows,
    avg(delay) / 3600e6 AS mean_delay_hours,
    max(delay) / 3600e6 AS max_delay_hours
FROM arrivals
GROUP BY arrival_day

WITH gaps AS (
    SELECT *, failed_on - lag(failed_on) OVER (PARTITION BY equipamento ORDER BY failed_on) AS gap
    FROM (SELECT DISTINCT equipamento, CAST(data_criacao AS DATE) AS failed_on FROM ${breakdowns})
)
SELECT equipamento, count(*) AS failures, max(failed_on) AS last_failure, avg(gap) AS mean_gap_days,
    CAST(min(gap) AS INTEGER) AS shortest_gap_days
FROM gaps
GROUP BY equipamento

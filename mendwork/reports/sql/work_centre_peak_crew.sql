WITH staffed AS (
    SELECT DISTINCT * FROM order_operations WHERE executantes > 0 AND data_fim > data_inicio
)
SELECT
    ct,
    CAST(sum(executantes) AS BIGINT) AS peak_crew,
    instant AS peak_at,
    count(*) AS operations_at_peak
FROM (SELECT DISTINCT ct, data_inicio AS instant FROM staffed)
JOIN staffed USING (ct)
WHERE data_inicio <= instant AND instant < data_fim
GROUP BY ct, instant
QUALIFY row_number() OVER (PARTITION BY ct ORDER BY sum(executantes) DESC, instant) = 1

WITH observed AS (
    SELECT
        coalesce(list_min(regexp_extract_all(codigo_code_medida, '[A-D]')), 'other') AS priority,
        data_conclusao < TIMESTAMP '2024-07-01' AS is_finished,
        if(is_finished, CAST(data_conclusao AS DATE), DATE '2024-07-01')
            - CAST(data_criacao AS DATE) AS age_days
    FROM (SELECT DISTINCT * FROM tasks)
    WHERE data_criacao < TIMESTAMP '2024-07-01' AND (data_conclusao < data_criacao) IS NOT TRUE
),
steps AS (
    SELECT
        priority,
        CAST(age_days AS INTEGER) AS age_days,
        CAST(sum(count(*)) OVER (PARTITION BY priority ORDER BY age_days DESC) AS BIGINT)
            AS at_risk,
        count(*) FILTER (is_finished) AS finished
    FROM observed
    GROUP BY priority, age_days
)
SELECT *, product(1 - finished / at_risk) OVER (PARTITION BY priority ORDER BY age_days) AS survival
FROM steps
WHERE finished > 0

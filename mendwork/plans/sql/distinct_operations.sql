-- NaN is found as text: DuckDB answers isnan from Parquet statistics, which leave NaN out.
SELECT * REPLACE (
    if(CAST(duracao AS VARCHAR) LIKE '%nan', NULL, duracao) AS duracao,
    if(CAST(trabalho AS VARCHAR) LIKE '%nan', NULL, trabalho) AS trabalho,
    if(CAST(trabalho_real AS VARCHAR) LIKE '%nan', NULL, trabalho_real) AS trabalho_real
)
FROM (SELECT DISTINCT * FROM order_operations)

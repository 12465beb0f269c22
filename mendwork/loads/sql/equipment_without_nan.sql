-- NaN is found as text: DuckDB answers isnan from Parquet statistics, which leave NaN out.
SELECT * REPLACE (
    if(CAST(equi_vl_aquisicao AS VARCHAR) LIKE '%nan', NULL, equi_vl_aquisicao) AS equi_vl_aquisicao
)
FROM equipment_source

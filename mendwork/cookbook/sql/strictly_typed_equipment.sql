SELECT
    if(equi_cd_equipamento IN ('', 'Null'), NULL, equi_cd_equipamento) AS equi_cd_equipamento,
    CAST(construction_year AS BIGINT) AS equi_an_construcao,
    service_date AS equi_dt_inicio_operacao
FROM ${validate_equipment_types}
WHERE bad_columns IS NULL

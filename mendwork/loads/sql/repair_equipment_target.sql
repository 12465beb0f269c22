WITH versions AS (FROM equipment_target UNION ALL FROM ${equipment_in_scope})
SELECT * FROM ${latest_equipment}
UNION ALL
SELECT * FROM equipment_target WHERE equi_cd_equipamento IS NULL

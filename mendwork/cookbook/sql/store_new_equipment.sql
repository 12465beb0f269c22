SELECT * FROM equipment_target
UNION ALL
SELECT * FROM ${changed_equipment} ANTI JOIN equipment_target USING (equi_cd_equipamento)

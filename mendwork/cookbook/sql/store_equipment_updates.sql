WITH versions AS (FROM ${changed_equipment} SEMI JOIN equipment_target USING (equi_cd_equipamento))
SELECT * FROM ${merged_equipment}

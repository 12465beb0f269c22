-- The equipment copy after the enclosing statement's `versions` are merged into it.
WITH winners AS ${latest_equipment}
SELECT * FROM equipment_target ANTI JOIN winners USING (equi_cd_equipamento)
UNION ALL
SELECT winners.* FROM winners LEFT JOIN equipment_target USING (equi_cd_equipamento)

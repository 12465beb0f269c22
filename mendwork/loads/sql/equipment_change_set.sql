SELECT
    *,
    CASE
        WHEN equi_cd_equipamento IS NULL THEN 'rejected'
        WHEN equi_cd_equipamento IN (SELECT equi_cd_equipamento FROM equipment_target) THEN 'update'
        ELSE 'insert'
    END AS change_action
FROM ${extracted_equipment}

WITH old_cells AS (
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM equipment_target)
    UNPIVOT INCLUDE NULLS (old_value FOR column_name IN (COLUMNS(* EXCLUDE equi_cd_equipamento)))
),
new_cells AS (
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM ${changed_equipment})
    UNPIVOT INCLUDE NULLS (new_value FOR column_name IN (COLUMNS(* EXCLUDE equi_cd_equipamento)))
),
cells AS (FROM old_cells JOIN new_cells USING (equi_cd_equipamento, column_name))
SELECT
    column_name,
    count(equi_cd_equipamento) AS overwritten_rows,
    count(*) FILTER (
        if(
            data_type = 'DOUBLE',
            TRY_CAST(old_value AS DOUBLE) IS DISTINCT FROM TRY_CAST(new_value AS DOUBLE),
            old_value IS DISTINCT FROM new_value
        )
    ) AS changed_rows,
    count(*) FILTER (old_value IS NOT NULL AND new_value IS NULL) AS wiped_rows
FROM information_schema.columns
LEFT JOIN cells USING (column_name)
WHERE table_name = 'equipment_target' AND column_name <> 'equi_cd_equipamento'
GROUP BY column_name

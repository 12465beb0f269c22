SELECT
    *,
    greatest(
        (SELECT equipment FROM ${load_marks}),
        (
            SELECT max(equi_df_atualizacao_ods)
            FROM ${equipment_in_scope}
            WHERE equi_cd_equipamento IS NOT NULL
        )
    ) AS stored_mark
FROM ${sync_equipment}

SELECT equi_cd_equipamento AS code, equi_cd_superior AS parent
FROM equipment_source
WHERE code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY code ORDER BY equi_df_atualizacao_ods DESC, parent DESC) = 1

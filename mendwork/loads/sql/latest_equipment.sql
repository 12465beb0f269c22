-- The highest of the enclosing statement's `versions` for each code.
SELECT DISTINCT ON (equi_cd_equipamento) *
FROM versions
WHERE equi_cd_equipamento IS NOT NULL
ORDER BY equi_df_atualizacao_ods DESC, COLUMNS(*) DESC

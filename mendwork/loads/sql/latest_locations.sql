-- The highest of the enclosing statement's `versions` for each path.
SELECT DISTINCT ON (loin_nm_local_instalacao) *
FROM versions
WHERE loin_nm_local_instalacao IS NOT NULL
ORDER BY loin_df_atualizacao_ods DESC, COLUMNS(*) DESC

WITH versions AS (
    SELECT equi_cd_equipamento, equi_df_atualizacao_ods AS valid_from,
        max(loin_nm_local_instalacao) AS path
    FROM equipment_source
    WHERE equi_cd_equipamento IS NOT NULL AND valid_from IS NOT NULL
    GROUP BY equi_cd_equipamento, valid_from
),
moves AS (
    SELECT *, lag(path) OVER in_order AS previous_path
    FROM versions
    WINDOW in_order AS (PARTITION BY equi_cd_equipamento ORDER BY valid_from)
    QUALIFY row_number() OVER in_order = 1 OR path IS DISTINCT FROM previous_path
)
SELECT
    equi_cd_equipamento,
    valid_from,
    lead(valid_from) OVER (PARTITION BY equi_cd_equipamento ORDER BY valid_from) AS valid_to,
    path AS loin_nm_local_instalacao,
    (left(path, 6) <> left(previous_path, 6)) IS TRUE AS site_changed
FROM moves

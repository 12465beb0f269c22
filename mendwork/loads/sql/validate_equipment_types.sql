WITH typed AS (
    SELECT
        equi_cd_equipamento,
        equi_df_atualizacao_ods,
        trim(equi_an_construcao, ' ') AS year_text,
        trim(equi_dt_inicio_operacao, ' ') AS date_text,
        TRY_CAST(regexp_extract(year_text, '^[1-9]\d{3}$') AS INTEGER) AS construction_year,
        TRY_CAST(regexp_extract(date_text, '^[1-9]\d{3}-\d\d-\d\d$') AS DATE) AS service_date,
        construction_year IS NULL AND year_text NOT IN ('', 'Null') AS bad_year,
        service_date IS NULL AND date_text NOT IN ('', 'Null') AS bad_date
    FROM equipment_source
)
SELECT
    * EXCLUDE (year_text, date_text, bad_year, bad_date),
    nullif(
        concat_ws(
            ',',
            if(bad_year, 'equi_an_construcao', NULL),
            if(bad_date, 'equi_dt_inicio_operacao', NULL)
        ),
        ''
    ) AS bad_columns
FROM typed

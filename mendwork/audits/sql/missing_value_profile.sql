WITH cells AS (
    SELECT 'equipment_source' AS table_name, *
    FROM (SELECT * EXCLUDE (equi_vl_aquisicao, equi_df_atualizacao_ods) FROM equipment_source)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'location_source', *
    FROM (SELECT * EXCLUDE (loin_df_atualizacao_ods) FROM location_source)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'status_history', *
    FROM (SELECT COLUMNS('^hiso_(cd|in|tx)_') FROM status_history)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'task_text', *
    FROM (SELECT COLUMNS('^telo_(cd|tx)_') FROM task_text)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT
    table_name,
    column_name,
    count(cells.column_name) AS row_count,
    count(cells.column_name) - count(cell) AS null_rows,
    count(*) FILTER (trim(cell, ' ') = '') AS blank_rows,
    count(*) FILTER (cell = 'Null') AS marker_rows,
    count(*) FILTER ((cell LIKE ' %' OR cell LIKE '% ') AND trim(cell, ' ') <> '') AS padded_rows,
    CAST(max(length(cell)) AS INTEGER) AS max_length
FROM information_schema.columns
LEFT JOIN cells USING (table_name, column_name)
WHERE table_name IN ('equipment_source', 'location_source', 'status_history', 'task_text')
    AND data_type = 'VARCHAR'
GROUP BY table_name, column_name

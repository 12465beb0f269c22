SELECT
    ordem,
    CASE
        WHEN data_fim_real IS NULL THEN if(data_inicio_real IS NULL, 'waiting', 'started')
        ELSE if(data_fim_real >= data_base_fim + INTERVAL 1 DAY, 'finished late', 'finished')
    END AS progress
FROM work_orders

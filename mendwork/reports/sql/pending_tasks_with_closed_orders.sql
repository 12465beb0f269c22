SELECT
    numero_objeto,
    o.ordem,
    coalesce(o.data_ente, o.data_ence) AS closed_at,
    CAST(DATE '2024-07-01' - CAST(closed_at AS DATE) AS INTEGER) AS days_waiting
FROM ${reported_tasks} t
JOIN ${classified_tasks} USING (numero_objeto)
JOIN ${current_orders} o ON o.ordem = t.numero_ordem_manuntecao
WHERE pend = 1 AND trim(o.ordem, ' ') <> '' AND closed_at < TIMESTAMP '2024-07-01'

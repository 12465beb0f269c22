WITH repairs AS (
    SELECT nota AS repair_nota, equipamento, max(data_fim_real) AS repaired_at
    FROM notifications
    JOIN work_orders USING (ordem)
    WHERE trim(ordem, ' ') <> ''
    GROUP BY nota, equipamento
)
SELECT nota, equipamento, repair_nota, repaired_at,
    (epoch_us(data_criacao) - epoch_us(repaired_at)) / 86400e6 AS days_since_repair
FROM ${breakdowns}
JOIN repairs USING (equipamento)
WHERE repair_nota <> nota
    AND repaired_at < data_criacao
    AND repaired_at >= data_criacao - INTERVAL 720 HOUR
QUALIFY row_number() OVER (PARTITION BY nota ORDER BY repaired_at DESC, repair_nota) = 1

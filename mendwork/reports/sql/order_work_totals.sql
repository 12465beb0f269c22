SELECT
    o.ordem,
    count(p.ordem) AS operation_count,
    coalesce(sum(trabalho), 0) AS planned_hours,
    coalesce(sum(trabalho_real), 0) AS actual_hours,
    coalesce(
        sum(duracao * CASE upper(trim(unidade_duracao, ' '))
            WHEN 'H' THEN 1 WHEN 'MIN' THEN 1 / 60 WHEN 'D' THEN 24
        END),
        0
    ) AS duration_hours,
    if(planned_hours > 0, actual_hours / planned_hours, NULL) AS overrun_ratio,
    min(data_inicio) AS first_start,
    max(data_fim) AS last_end
FROM (SELECT DISTINCT ordem FROM work_orders WHERE ordem IS NOT NULL) o
LEFT JOIN ${distinct_operations} p ON p.ordem = o.ordem
GROUP BY o.ordem

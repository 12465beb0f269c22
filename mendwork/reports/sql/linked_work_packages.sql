WITH RECURSIVE uses AS (
    SELECT *
    FROM (
        SELECT nota, ordem FROM notifications
        UNION
        SELECT nota, numero_ordem_manuntecao FROM tasks JOIN notifications ON nota = numero_nota
    )
    WHERE trim(ordem, ' ') <> ''
),
reach(nota, other) AS (
    SELECT nota, nota FROM notifications
    UNION
    SELECT reach.nota, theirs.nota
    FROM reach
    JOIN uses mine ON mine.nota = reach.other
    JOIN uses theirs ON theirs.ordem = mine.ordem
),
packages AS (SELECT nota, min(other) AS package_id FROM reach GROUP BY nota),
sizes AS (
    SELECT package_id, count(DISTINCT nota) AS package_notifications,
        count(DISTINCT ordem) AS package_orders
    FROM packages
    LEFT JOIN uses USING (nota)
    GROUP BY package_id
)
SELECT nota, package_id, package_notifications, package_orders
FROM packages
JOIN sizes USING (package_id)

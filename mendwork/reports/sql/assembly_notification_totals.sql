WITH RECURSIVE links AS ${equipment_parents},
membership(assembly, member) AS (
    SELECT code, code FROM links
    UNION
    SELECT assembly, code FROM membership JOIN links ON parent = member
)
SELECT
    assembly AS equi_cd_equipamento,
    count(DISTINCT member) AS members,
    count(nota) FILTER (member = assembly) AS own_notifications,
    count(nota) AS assembly_notifications
FROM membership
LEFT JOIN notifications ON equipamento = member
GROUP BY assembly

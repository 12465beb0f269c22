WITH RECURSIVE links AS ${equipment_parents},
rooted(code, root_code, depth, link_state) AS (
    SELECT code, code, 0, if(parent IS NULL, 'ok', 'unknown_parent')
    FROM links
    WHERE parent IS NULL OR parent NOT IN (SELECT code FROM links)
    UNION ALL
    SELECT links.code, root_code, depth + 1, link_state
    FROM links
    JOIN rooted ON rooted.code = links.parent
)
SELECT code AS equi_cd_equipamento, root_code, depth, coalesce(link_state, 'loop') AS link_state
FROM links
LEFT JOIN rooted USING (code)

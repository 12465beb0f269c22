-- The task rows whose history and text are loaded, repeats included.
SELECT replace(t.numero_objeto, ' ', '') AS object_key, left(n.local_instalacao, 6) AS site
FROM tasks t
JOIN notifications n ON n.nota = t.numero_nota
WHERE n.tipo_nota = 'ZR' AND left(n.local_instalacao, 6) IN ${configured_sites}

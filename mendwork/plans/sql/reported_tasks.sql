-- Once each, the tasks of notifications that are reported by task.
SELECT DISTINCT t.*, n.local_instalacao, left(n.local_instalacao, 6) AS cod_plat
FROM tasks t
JOIN notifications n ON n.nota = t.numero_nota
WHERE n.tipo_nota = 'ZR'

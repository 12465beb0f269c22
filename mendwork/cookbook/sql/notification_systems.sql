SELECT nota, local_instalacao, left(regexp_replace(local_instalacao, '^[^.]*\.', ''), 4) AS cod_sist
FROM notifications

SELECT nota, local_instalacao, left(local_instalacao, 6) AS cod_plat FROM notifications

SELECT * FROM notifications WHERE left(local_instalacao, 6) IN ${configured_sites}

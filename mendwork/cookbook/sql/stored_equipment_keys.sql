SELECT equi_cd_equipamento, loin_nm_local_instalacao
FROM equipment_target
WHERE left(loin_nm_local_instalacao, 6) IN ${configured_sites}

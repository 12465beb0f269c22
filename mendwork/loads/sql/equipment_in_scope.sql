SELECT *
FROM ${equipment_without_nan}
WHERE left(loin_nm_local_instalacao, 6) IN ${configured_sites}

SELECT * FROM location_source WHERE left(loin_nm_local_instalacao, 6) IN ${configured_sites}

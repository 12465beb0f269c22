SELECT * FROM location_target SEMI JOIN ${changed_locations} USING (loin_nm_local_instalacao)

SELECT * FROM ${changed_locations} ANTI JOIN location_target USING (loin_nm_local_instalacao)

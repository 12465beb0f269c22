SELECT * FROM ${sync_locations} ANTI JOIN ${new_locations} USING (loin_nm_local_instalacao)

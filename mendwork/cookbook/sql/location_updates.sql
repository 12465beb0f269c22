SELECT changed.*
FROM ${changed_locations} changed
JOIN location_target USING (loin_nm_local_instalacao)

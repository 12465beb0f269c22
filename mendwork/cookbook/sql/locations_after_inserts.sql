SELECT * FROM location_target
UNION ALL BY NAME
SELECT * FROM ${new_locations}

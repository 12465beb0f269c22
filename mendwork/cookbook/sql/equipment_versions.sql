SELECT * FROM equipment_source

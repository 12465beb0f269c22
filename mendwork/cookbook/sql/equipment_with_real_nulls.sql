SELECT * FROM ${equipment_without_markers}

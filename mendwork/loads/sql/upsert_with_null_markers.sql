WITH versions AS ${equipment_without_markers}
SELECT * FROM ${merged_equipment}

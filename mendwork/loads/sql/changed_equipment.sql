WITH versions AS ${extracted_equipment}
SELECT * FROM ${latest_equipment}

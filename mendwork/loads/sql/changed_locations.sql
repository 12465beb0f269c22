WITH versions AS ${extracted_locations}
SELECT * FROM ${latest_locations}

WITH versions AS (FROM location_source)
SELECT * FROM ${merged_locations}

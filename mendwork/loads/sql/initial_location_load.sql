WITH versions AS ${locations_in_scope}
SELECT * FROM ${latest_locations}

SELECT DISTINCT * FROM ${location_updates}

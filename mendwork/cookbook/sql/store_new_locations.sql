SELECT * FROM ${locations_after_inserts}

SELECT * FROM ${locations_in_scope}

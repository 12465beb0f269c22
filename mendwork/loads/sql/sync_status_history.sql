SELECT * FROM history_target
UNION ALL
SELECT *
FROM (SELECT * EXCLUDE (site) FROM ${extracted_history}) taken
ANTI JOIN history_target stored ON taken IS NOT DISTINCT FROM stored

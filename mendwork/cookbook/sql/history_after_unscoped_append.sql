SELECT * FROM history_target
UNION ALL
SELECT *
FROM ${history_from_mark} taken
ANTI JOIN history_target stored ON taken IS NOT DISTINCT FROM stored

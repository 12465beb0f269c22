-- The location copy after the enclosing statement's `versions` are merged into it.
WITH winners AS ${latest_locations}
SELECT * FROM location_target ANTI JOIN winners USING (loin_nm_local_instalacao)
UNION ALL BY NAME
SELECT winners.*, observacao_local
FROM winners
LEFT JOIN location_target USING (loin_nm_local_instalacao)

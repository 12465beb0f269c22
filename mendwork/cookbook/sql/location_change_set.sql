SELECT
    *,
    if(
        loin_nm_local_instalacao IN (SELECT loin_nm_local_instalacao FROM location_target),
        'update',
        'insert'
    ) AS change_action
FROM ${changed_locations}

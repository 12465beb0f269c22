SELECT
    coalesce(cod_plat, '') AS site,
    count(*) AS row_count,
    count(DISTINCT nota_zr) AS notification_count,
    count(*) FILTER (pend = 1) AS pending_rows,
    max(dt_venc) AS latest_due
FROM ${view_tasks}
GROUP BY site

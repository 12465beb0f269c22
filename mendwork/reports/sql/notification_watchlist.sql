SELECT nota, imed_pria, impd, susp, inc1, inc2, inc3, parada_ums, contingenciamento
FROM ${classified_notifications}
WHERE tipo_nota <> 'ZR'
    AND (
        1 IN (imed_pria, impd, susp, inc1, inc2, inc3, parada_ums)
        OR contingenciamento IS NOT NULL
    )

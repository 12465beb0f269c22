SELECT nota, sit_notas, nova_data_ence, pend, quit, canc
FROM ${classified_notifications}
WHERE tipo_nota <> 'ZR'

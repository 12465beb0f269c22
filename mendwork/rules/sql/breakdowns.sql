SELECT *
FROM notifications
WHERE tipo_intervencao = 'CORRETIVA' AND data_criacao IS NOT NULL AND trim(equipamento, ' ') <> ''

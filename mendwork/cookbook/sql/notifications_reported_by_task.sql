SELECT * FROM notifications WHERE tipo_nota = 'ZR'

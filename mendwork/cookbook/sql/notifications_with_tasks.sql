SELECT nota, tipo_nota, numero_objeto, texto_breve_medida
FROM notifications
LEFT JOIN tasks ON numero_nota = nota

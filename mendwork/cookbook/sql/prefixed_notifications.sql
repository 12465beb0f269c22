SELECT COLUMNS('.*') AS "nota_\0"
FROM (
    SELECT nota, tipo_nota, texto_breve, status_sistema, status_usuario, ordem, local_instalacao,
        equipamento, autor_nota, data_criacao, sala, data_encerramento
    FROM notifications
)

WITH n AS (
    SELECT nota, tipo_nota, texto_breve, status_sistema, status_usuario, ordem, local_instalacao,
        equipamento, autor_nota, data_criacao, sala, data_encerramento
    FROM notifications
    WHERE tipo_nota = 'ZR'
),
t AS (
    SELECT numero_nota, numero_interno_medida, numero_medida, numero_interno_parte,
        codigo_code_medida, texto_breve_medida, texto_status_sistema, texto_status_usuario,
        numero_objeto, codigo_parceiro_funcao, codigo_parceiro_responsavel, codigo_catalogo_medida,
        indicador_marcacao_eliminacao, numero_ordem_manuntecao, codigo_centro_sap_localizacao,
        codigo_localizacao, indicador_existe_texto_longo, codigo_usuario_criacao, data_criacao,
        codigo_usuario_modificacao, data_modificacao, data_conclusao_planejada,
        codigo_usuario_conclusao, data_conclusao
    FROM tasks
),
x AS (SELECT telo_cd_objeto, telo_tx_linha FROM task_text),
m AS (SELECT object_key AS hiso_cd_objeto, ph, msuc, elim, canc FROM ${status_milestones})
SELECT *
FROM (SELECT COLUMNS('.*') AS "nota_\0" FROM n)
LEFT JOIN (SELECT COLUMNS('.*') AS "medida_\0" FROM t) ON medida_numero_nota = nota_nota
LEFT JOIN (SELECT COLUMNS('.*') AS "txt_longo_\0" FROM x)
    ON rtrim(txt_longo_telo_cd_objeto, ' ') = rtrim(medida_numero_objeto, ' ')
LEFT JOIN (SELECT COLUMNS('.*') AS "status_\0" FROM m)
    ON status_hiso_cd_objeto = rtrim(medida_numero_objeto, ' ')

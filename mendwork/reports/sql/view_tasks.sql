-- Stated on the base tables, so that it does not depend on the task-detail view.
SELECT
    coalesce(t.nota_nr, '--') AS nota_nr,
    n.nota AS nota_zr,
    n.ordem AS ordem_zr,
    t.numero_interno_medida AS medida_nr_int,
    n.tipo_nota AS nota_tipo,
    concat(coalesce(t.heading, 'Med:  '), trim(x.telo_tx_linha, ' ')) AS descricao,
    t.data_criacao AS dt_criacao,
    t.codigo_usuario_criacao AS criado_por,
    coalesce(t.cod_resp, '-') AS cod_resp,
    n.local_instalacao AS loc_inst,
    left(loc_inst, 6) AS cod_plat,
    left(regexp_replace(loc_inst, '^[^.]*\.', ''), 4) AS cod_sist,
    coalesce(c.sit_medida, 'Verificar') AS sit_medida,
    n.equipamento AS equip,
    t.codigo_code_medida AS crit_selec,
    t.codigo_localizacao AS localizacao,
    t.codigo_catalogo_medida AS parada_campanha,
    coalesce(t.status, ' ') AS status,
    t.codigo_parceiro_responsavel AS ct_direcionador,
    concat(n.status_sistema, ' ', n.status_usuario) AS status_zr,
    t.numero_ordem_manuntecao AS ordem,
    d.msuc AS dt_msuc,
    d.elim AS dt_elim,
    d.canc AS dt_canc,
    d.ph AS dt_ph,
    d.due_at AS dt_venc,
    coalesce(c.pend, 0) AS pend,
    coalesce(c.quit, 0) AS quit,
    coalesce(c.canc, 0) AS canc,
    d.closed_at AS dt_encerramento
FROM notifications n
LEFT JOIN ${labelled_tasks} t ON t.numero_nota = n.nota
LEFT JOIN ${classified_tasks} c ON c.numero_objeto = t.numero_objeto
LEFT JOIN ${task_deadlines} d ON d.numero_objeto = t.numero_objeto
LEFT JOIN task_text x ON rtrim(x.telo_cd_objeto, ' ') = rtrim(t.numero_objeto, ' ')
WHERE n.tipo_nota = 'ZR'

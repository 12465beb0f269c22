SELECT
    nota AS nota_nr,
    tipo_nota AS nota_tipo,
    descricao,
    ordem,
    data_criacao AS dt_criacao,
    chave_criador_nota AS criado_por,
    cod_resp,
    cod_ct_resp,
    local_instalacao AS loc_inst,
    cod_plat,
    left(regexp_replace(loc_inst, '^[^.]*\.', ''), 4) AS cod_sist,
    equipamento AS equip,
    campo_selecao AS crit_selec,
    status,
    data_encerramento AS data_ence,
    nova_data_ence,
    data_fim_desejado AS dt_venc,
    tipo_intervencao,
    sit_notas, pend, quit, canc,
    imed_pria, impd, susp, inc1, inc2, inc3, parada_ums, contingenciamento,
    data_hora_atualizacao_ods AS ultima_carga_ods
FROM ${classified_notifications}
WHERE tipo_nota <> 'ZR'

SELECT
    ordem, tipo_ordem, cod_resp, tam, cpo,
    s AS status_ordem,
    left(local_instalacao, 6) AS cod_plat,
    left(regexp_replace(local_instalacao, '^[^.]*\.', ''), 4) AS cod_sist,
    ct_responsavel AS ct_resp_ordem,
    centro_ct_responsavel AS centro,
    sit_ordem, aber, lib, lib_cnpa, lib_conf, ente, ence,
    data_base_fim, data_base_inicio, data_ente, data_ence, data_inicio_real, data_fim_real,
    data_hora_atualizacao_staging AS ultima_carga_staging,
    data_hora_atualizacao_ods AS ultima_carga_ods
FROM ${classified_orders}

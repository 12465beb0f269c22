-- Every work-order row with its stage, flags and labels.
SELECT
    *,
    status_sistema_ordem || ' ' || status_usuario_ordem AS s,
    gpm_ordem || ' ' || centro_planejamento AS cod_resp,
    CASE
        WHEN coalesce(trim(s, ' '), '') = '' THEN '0 - Arquivamento SAP'
        WHEN contains(s, 'ABER') THEN '1 - Ordem Aberta'
        WHEN contains(s, 'LIB  CONF') THEN '4 - Ordem Conf.Final'
        WHEN contains(s, 'LIB  CNPA') THEN '3 - Ordem Conf.Parcial'
        WHEN contains(s, 'LIB') THEN '2 - Ordem Liberada'
        WHEN regexp_matches(s, 'NEXE|MREL|EXCL|SCAN|ELIM') THEN '6 - Ordem Eliminada/ Não Executada'
        WHEN contains(s, 'ENTE') THEN '5 - Ordem Encerrada tecnicamente'
        WHEN contains(s, 'ENCE') THEN '6 - Ordem Comercialmente'
        ELSE 'Verificar'
    END AS sit_ordem,
    [
        code FOR code IN ['ABER', 'LIB', 'CNPA', 'CONF', 'ENTE', 'ENCE']
        IF ordem IS NOT NULL AND contains(status_sistema_ordem || ' ' || status_usuario_ordem, code)
    ] AS codes,
    if('ABER' IN codes, 1, 0) AS aber,
    if('LIB' IN codes AND NOT list_has_any(codes, ['CNPA', 'CONF']), 1, 0) AS lib,
    if(list_has_all(codes, ['LIB', 'CNPA']), 1, 0) AS lib_cnpa,
    if(list_has_all(codes, ['LIB', 'CONF']), 1, 0) AS lib_conf,
    if('ENTE' IN codes, 1, 0) AS ente,
    if('ENCE' IN codes, 1, 0) AS ence
FROM work_orders

-- Every notification, of any type, with its stage, flags and labels.
WITH facts AS (
    SELECT
        *,
        status_sistema || ' ' || status_usuario AS status,
        coalesce(data_encerramento, data_ultima_modificacao) AS nova_data_ence,
        contains(status, 'MSPR') AS in_progress,
        contains(status, 'TRIA') AS triaged,
        contains(status, 'SUSP') AS suspended,
        regexp_matches(status, 'MREL|MSEN') AS ended,
        ordem IS NOT NULL AS has_order
    FROM notifications
)
SELECT
    *,
    left(local_instalacao, 6) AS cod_plat,
    'Nota: ' || texto_breve AS descricao,
    gpm_nota || '-' || centro_planejamento AS cod_resp,
    ct_responsavel || '-' || centro_planejamento AS cod_ct_resp,
    CASE
        WHEN ended THEN if(contains(status, 'MREL'), '6 - ELIMINADA', '5 - QUITADA/ENCERRADA')
        WHEN in_progress THEN CASE
            WHEN has_order THEN '4 - ORDEM GERADA'
            WHEN suspended THEN '2 - SUSPENSA'
            WHEN triaged THEN '3 - TRIADA/GERAR ORDEM'
            ELSE '1 - AVALIAR/TRIAR NOTA'
        END
        WHEN regexp_matches(status, 'MSPN|MSDI') THEN '0 - AGUARD.LIB/APROV'
        ELSE 'VERIFICAR'
    END AS sit_notas,
    if(nova_data_ence IS NULL, 1, 0) AS pend,
    if(pend = 0 AND NOT ended, 1, 0) AS quit,
    if(pend = 0 AND ended, 1, 0) AS canc,
    if(regexp_matches(status, 'IMED|PRIA'), 1, 0) AS imed_pria,
    if(contains(status, 'IMPD'), 1, 0) AS impd,
    if(in_progress AND suspended AND NOT triaged AND NOT has_order, 1, 0) AS susp,
    if(in_progress AND suspended AND triaged AND NOT has_order, 1, 0) AS inc1,
    if(in_progress AND NOT suspended AND NOT triaged AND has_order, 1, 0) AS inc2,
    if(in_progress AND suspended AND NOT triaged AND has_order, 1, 0) AS inc3,
    if(regexp_matches(status, 'LUCA|LUPA|PPRO|SUMS'), 1, 0) AS parada_ums,
    CASE
        WHEN contains(status, 'CNTN') THEN 'Contingenciamento Não Necessário'
        WHEN contains(status, 'CONT') THEN 'Contingenciado/Análise Cont'
        WHEN contains(status, 'CNTS') THEN 'Contingenciamento Necessário'
        WHEN contains(status, 'CNTA') THEN 'Avaliar Nec. Contingenciamento'
    END AS contingenciamento
FROM facts

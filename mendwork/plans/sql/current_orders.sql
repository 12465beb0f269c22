SELECT *
FROM work_orders
WHERE ordem IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY ordem
    ORDER BY data_hora_atualizacao_ods DESC, tipo_ordem DESC, gpm_ordem DESC,
        centro_planejamento DESC, tam DESC, cpo DESC, status_sistema_ordem DESC,
        status_usuario_ordem DESC, local_instalacao DESC, ct_responsavel DESC,
        centro_ct_responsavel DESC, data_base_fim DESC, data_base_inicio DESC, data_ente DESC,
        data_ence DESC, data_inicio_real DESC, data_fim_real DESC,
        data_hora_atualizacao_staging DESC
) = 1

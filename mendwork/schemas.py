"""Schemas of the maintenance tables, with columns in table order.

Identifiers are strings to preserve leading zeros. Timestamps have no time zone.
"""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
TIME = TimestampNTZType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


NOTIFICATIONS = build_schema(
    nota=TEXT,
    tipo_nota=TEXT,
    texto_breve=TEXT,
    ordem=TEXT,
    chave_criador_nota=TEXT,
    gpm_nota=TEXT,
    centro_planejamento=TEXT,
    ct_responsavel=TEXT,
    local_instalacao=TEXT,
    equipamento=TEXT,
    campo_selecao=TEXT,
    status_sistema=TEXT,
    status_usuario=TEXT,
    tipo_intervencao=TEXT,
    autor_nota=TEXT,
    sala=TEXT,
    data_criacao=TIME,
    data_encerramento=TIME,
    data_ultima_modificacao=TIME,
    data_fim_desejado=TIME,
    data_hora_atualizacao_ods=TIME,
)

TASKS = build_schema(
    numero_objeto=TEXT,
    numero_nota=TEXT,
    numero_interno_medida=TEXT,
    numero_medida=TEXT,
    numero_interno_parte=TEXT,
    codigo_grupo_code_medida=TEXT,
    codigo_code_medida=TEXT,
    texto_breve_medida=TEXT,
    texto_status_sistema=TEXT,
    texto_status_usuario=TEXT,
    codigo_parceiro_funcao=TEXT,
    codigo_parceiro_responsavel=TEXT,
    numero_componente_afetado=TEXT,
    numero_interno_causa=TEXT,
    codigo_catalogo_medida=TEXT,
    indicador_marcacao_eliminacao=TEXT,
    numero_ordem_manuntecao=TEXT,
    codigo_centro_sap_localizacao=TEXT,
    codigo_localizacao=TEXT,
    indicador_classificacao_medida=TEXT,
    indicador_existe_texto_longo=TEXT,
    codigo_usuario_criacao=TEXT,
    codigo_usuario_modificacao=TEXT,
    codigo_usuario_conclusao=TEXT,
    data_criacao=TIME,
    data_modificacao=TIME,
    data_inicio_planejada=TIME,
    data_conclusao_planejada=TIME,
    data_conclusao=TIME,
    data_hora_atualizacao_staging=TIME,
    data_hora_atualizacao_ods=TIME,
)

STATUS_HISTORY = build_schema(
    hiso_cd_objeto=TEXT,
    hiso_cd_status_objeto=TEXT,
    hiso_qn_modificacao_status=LONG,
    hiso_in_tipo_status_objeto=TEXT,
    hiso_tx_breve_status=TEXT,
    hiso_tx_completo_status=TEXT,
    hiso_cd_usuario_modificacao=TEXT,
    hiso_dt_modificacao_status=TIME,
    hiso_cd_transacao_sap=TEXT,
    hiso_in_status_inativo=TEXT,
    hiso_in_tipo_modificacao=TEXT,
    hiso_cd_tipo_objeto_text_longo=TEXT,
    hiso_df_atualizacao_staging=TIME,
    hiso_df_atualizacao_ods=TIME,
)

TASK_TEXT = build_schema(
    telo_cd_objeto=TEXT,
    telo_cd_tabela_sap=TEXT,
    telo_cd_tipo_texto=TEXT,
    telo_qn_linha=LONG,
    telo_tx_linha=TEXT,
    telo_df_atualizacao_staging=TIME,
    telo_df_atualizacao_ods=TIME,
)

WORK_ORDERS = build_schema(
    ordem=TEXT,
    tipo_ordem=TEXT,
    gpm_ordem=TEXT,
    centro_planejamento=TEXT,
    tam=TEXT,
    cpo=TEXT,
    status_sistema_ordem=TEXT,
    status_usuario_ordem=TEXT,
    local_instalacao=TEXT,
    ct_responsavel=TEXT,
    centro_ct_responsavel=TEXT,
    data_base_fim=TIME,
    data_base_inicio=TIME,
    data_ente=TIME,
    data_ence=TIME,
    data_inicio_real=TIME,
    data_fim_real=TIME,
    data_hora_atualizacao_staging=TIME,
    data_hora_atualizacao_ods=TIME,
)

ORDER_OPERATIONS = build_schema(
    ordem=TEXT,
    sequencia_criacao_oper=LONG,
    operacao=TEXT,
    sub_operacao=TEXT,
    ct=TEXT,
    chave_controle=TEXT,
    texto_operacao=TEXT,
    executantes=LONG,
    duracao=DOUBLE,
    unidade_duracao=TEXT,
    status_sistema_operacao=TEXT,
    status_usuario_operacao=TEXT,
    trabalho=DOUBLE,
    trabalho_real=DOUBLE,
    cod_restricao_inicio=TEXT,
    restricao_inicio=TIME,
    cod_restricao_fim=TEXT,
    restricao_fim=TIME,
    numero_objeto_operacao=TEXT,
    confirmacao=TEXT,
    qtde_apropriacoes=LONG,
    data_inicio=TIME,
    data_fim=TIME,
    data_hora_atualizacao_staging=TIME,
    data_hora_atualizacao_ods=TIME,
)

EQUIPMENT = build_schema(
    equi_cd_equipamento=TEXT,
    loin_nm_local_instalacao=TEXT,
    equi_tx_descricao=TEXT,
    equi_cd_superior=TEXT,
    equi_cd_classe=TEXT,
    equi_nm_fabricante=TEXT,
    equi_in_criticidade=TEXT,
    equi_vl_aquisicao=DOUBLE,
    equi_an_construcao=TEXT,
    equi_dt_inicio_operacao=TEXT,
    equi_df_atualizacao_ods=TIME,
)

LOCATION_SOURCE = build_schema(
    loin_nm_local_instalacao=TEXT,
    loin_tx_descricao=TEXT,
    loin_cd_categoria=TEXT,
    loin_cd_centro_planejamento=TEXT,
    loin_tx_status=TEXT,
    loin_df_atualizacao_ods=TIME,
)

LOCATION_TARGET = build_schema(
    loin_nm_local_instalacao=TEXT,
    loin_df_atualizacao_ods=TIME,
    loin_cd_centro_planejamento=TEXT,
    loin_cd_categoria=TEXT,
    loin_tx_descricao=TEXT,
    loin_tx_status=TEXT,
    observacao_local=TEXT,
)

SYNC_CONTROL = build_schema(nome_tabela=TEXT, ultima_atualizacao=TIME, usuario=TEXT)

TABLES = {
    "notifications": NOTIFICATIONS,
    "tasks": TASKS,
    "status_history": STATUS_HISTORY,
    "history_target": STATUS_HISTORY,
    "task_text": TASK_TEXT,
    "work_orders": WORK_ORDERS,
    "order_operations": ORDER_OPERATIONS,
    "equipment_source": EQUIPMENT,
    "equipment_target": EQUIPMENT,
    "location_source": LOCATION_SOURCE,
    "location_target": LOCATION_TARGET,
    "sync_control": SYNC_CONTROL,
}

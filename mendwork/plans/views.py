"""The five reporting views.

With `ignore_case`, status and priority codes match in any case, as they do in a database with a
case-insensitive collation.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mendwork import schemas
from mendwork.functions.paths import site_code, system_code
from mendwork.functions.text import concat_lenient
from mendwork.operators.columns import (
    alias_columns,
    project,
    project_prefixed,
    require_columns,
)
from mendwork.operators.joins import lookup_join, pad_children, union_all, anti_join
from mendwork.plans.history import MILESTONES, status_milestones
from mendwork.plans.tasks import report_join_key
from mendwork.rules import notifications as notification_rules
from mendwork.rules import orders as order_rules
from mendwork.rules import tasks as task_rules

# Columns that the task-detail view selects from each table, in output order.
DETAIL_NOTIFICATION_COLUMNS = (
    "nota",
    "tipo_nota",
    "texto_breve",
    "status_sistema",
    "status_usuario",
    "ordem",
    "local_instalacao",
    "equipamento",
    "autor_nota",
    "data_criacao",
    "sala",
    "data_encerramento",
)
DETAIL_TASK_COLUMNS = (
    "numero_nota",
    "numero_interno_medida",
    "numero_medida",
    "numero_interno_parte",
    "codigo_code_medida",
    "texto_breve_medida",
    "texto_status_sistema",
    "texto_status_usuario",
    "numero_objeto",
    "codigo_parceiro_funcao",
    "codigo_parceiro_responsavel",
    "codigo_catalogo_medida",
    "indicador_marcacao_eliminacao",
    "numero_ordem_manuntecao",
    "codigo_centro_sap_localizacao",
    "codigo_localizacao",
    "indicador_existe_texto_longo",
    "codigo_usuario_criacao",
    "data_criacao",
    "codigo_usuario_modificacao",
    "data_modificacao",
    "data_conclusao_planejada",
    "codigo_usuario_conclusao",
    "data_conclusao",
)
DETAIL_TEXT_COLUMNS = ("telo_cd_objeto", "telo_tx_linha")

NEEDED_COLUMNS = {
    "notifications": schemas.NOTIFICATIONS.names,
    "tasks": DETAIL_TASK_COLUMNS,
    "task_text": DETAIL_TEXT_COLUMNS,
    "status_history": (
        "hiso_cd_objeto",
        "hiso_tx_breve_status",
        "hiso_dt_modificacao_status",
        "hiso_in_status_inativo",
    ),
    "work_orders": schemas.WORK_ORDERS.names,
    "order_operations": schemas.ORDER_OPERATIONS.names,
}


def task_detail(
    notifications: DataFrame,
    tasks: DataFrame,
    text: DataFrame,
    milestones: DataFrame,
    task_type: str = notification_rules.TASK_TYPE,
) -> DataFrame:
    """Return one row per task-reported notification, task and text line, with task milestones.

    Notifications without tasks and tasks without text or a key are kept, padded with nulls. They
    are unioned with inner joins because a left join could not split a skewed parent key.
    """
    parents = project_prefixed(
        notifications.filter(notification_rules.is_reported_by_task(task_type)),
        "nota_",
        DETAIL_NOTIFICATION_COLUMNS,
    )
    task_rows = project_prefixed(tasks, "medida_", DETAIL_TASK_COLUMNS)
    lines = project_prefixed(text, "txt_longo_", DETAIL_TEXT_COLUMNS)
    status_dates = project_prefixed(
        milestones.withColumnRenamed("object_key", "hiso_cd_objeto"),
        "status_",
        ["hiso_cd_objeto", *MILESTONES],
    )
    output_columns = [
        *parents.columns,
        *task_rows.columns,
        *lines.columns,
        *status_dates.columns,
    ]

    task_key = report_join_key("medida_numero_objeto")
    task_rows = task_rows.withColumns(
        {"nota_nota": F.col("medida_numero_nota"), "object_key": task_key}
    )
    lines = lines.withColumn("object_key", F.rtrim("txt_longo_telo_cd_objeto"))
    status_dates = status_dates.withColumn("object_key", F.col("status_hiso_cd_objeto"))
    # Join lines and milestones first so the wide task rows are shuffled only twice.
    enriched_lines = lookup_join(
        pad_children(lines, task_rows, ["object_key"]), status_dates, ["object_key"]
    )
    with_tasks = task_rows.join(parents, "nota_nota").join(enriched_lines, "object_key")
    return union_all([with_tasks, anti_join(parents, task_rows, ["nota_nota"])]).select(
        output_columns
    )


def task_report(
    detail: DataFrame,
    ignore_case: bool = False,
    days_allowed: Mapping[str, int] = task_rules.DAYS_ALLOWED,
) -> DataFrame:
    """Derive the stage, deadline, closing time and backlog flags for each task-detail row."""
    prefix = "medida_"
    status = task_rules.task_status(prefix, ignore_case)
    labels = task_rules.task_labels(prefix)
    return project(
        detail,
        nota_nr=task_rules.task_identifier(prefix),
        nota_zr="nota_nota",
        ordem_zr="nota_ordem",
        medida_nr_int="medida_numero_interno_medida",
        nota_tipo="nota_tipo_nota",
        descricao=task_rules.task_description("txt_longo_telo_tx_linha", prefix),
        dt_criacao="medida_data_criacao",
        criado_por="medida_codigo_usuario_criacao",
        cod_resp=labels["cod_resp"],
        loc_inst="nota_local_instalacao",
        cod_plat=site_code("nota_local_instalacao"),
        cod_sist=system_code("nota_local_instalacao"),
        sit_medida=task_rules.task_stage(status),
        equip="nota_equipamento",
        crit_selec="medida_codigo_code_medida",
        localizacao="medida_codigo_localizacao",
        parada_campanha="medida_codigo_catalogo_medida",
        status=labels["status"],
        ct_direcionador="medida_codigo_parceiro_responsavel",
        status_zr=concat_lenient(
            "nota_status_sistema", "nota_status_usuario", separator=" "
        ),
        ordem="medida_numero_ordem_manuntecao",
        dt_msuc="status_msuc",
        dt_elim="status_elim",
        dt_canc="status_canc",
        dt_ph="status_ph",
        dt_venc=task_rules.task_due_date(
            "status_ph", prefix, ignore_case, days_allowed
        ),
        **task_rules.task_backlog_flags(status),
        dt_encerramento=task_rules.task_closed_at("status_"),
    )


def notification_report(
    notifications: DataFrame,
    ignore_case: bool = False,
    task_type: str = notification_rules.TASK_TYPE,
) -> DataFrame:
    """Derive the stage, backlog flags and watch flags for notifications not reported by task."""
    status = notification_rules.notification_status(ignore_case)
    labels = notification_rules.notification_labels()
    return project(
        notifications.filter(~notification_rules.is_reported_by_task(task_type)),
        nota_nr="nota",
        nota_tipo="tipo_nota",
        descricao=labels["descricao"],
        ordem="ordem",
        dt_criacao="data_criacao",
        criado_por="chave_criador_nota",
        cod_resp=labels["cod_resp"],
        cod_ct_resp=labels["cod_ct_resp"],
        loc_inst="local_instalacao",
        cod_plat=site_code("local_instalacao"),
        cod_sist=system_code("local_instalacao"),
        equip="equipamento",
        crit_selec="campo_selecao",
        status=status.text,
        data_ence="data_encerramento",
        nova_data_ence=notification_rules.notification_closed_at(),
        dt_venc="data_fim_desejado",
        tipo_intervencao="tipo_intervencao",
        sit_notas=notification_rules.notification_stage(status),
        **notification_rules.notification_backlog_flags(status),
        **status.flags(notification_rules.WATCH_FLAGS),
        contingenciamento=notification_rules.notification_contingency(status),
        ultima_carga_ods="data_hora_atualizacao_ods",
    )


def work_order_report(work_orders: DataFrame, ignore_case: bool = False) -> DataFrame:
    """Derive the site, system, stage and lifecycle flags for each order row, keeping duplicates."""
    status = order_rules.order_status(ignore_case)
    labels = order_rules.order_labels()
    return work_orders.select(
        "ordem",
        "tipo_ordem",
        labels["cod_resp"].alias("cod_resp"),
        "tam",
        "cpo",
        labels["status_ordem"].alias("status_ordem"),
        site_code("local_instalacao").alias("cod_plat"),
        system_code("local_instalacao").alias("cod_sist"),
        F.col("ct_responsavel").alias("ct_resp_ordem"),
        F.col("centro_ct_responsavel").alias("centro"),
        order_rules.order_stage(status).alias("sit_ordem"),
        *alias_columns(status.flags(order_rules.LIFECYCLE_FLAGS)),
        "data_base_fim",
        "data_base_inicio",
        "data_ente",
        "data_ence",
        "data_inicio_real",
        "data_fim_real",
        F.col("data_hora_atualizacao_staging").alias("ultima_carga_staging"),
        F.col("data_hora_atualizacao_ods").alias("ultima_carga_ods"),
    )


def operation_report(operations: DataFrame) -> DataFrame:
    """Select the report columns for every operation, without transforming them."""
    return operations.select(schemas.ORDER_OPERATIONS.names)


def register_views(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    blank_is_active: bool = False,
    ignore_case: bool = False,
) -> list[str]:
    """Register the five reports as temporary views and return their names.

    `tables` maps the names in `NEEDED_COLUMNS` to the base tables. If any table is missing a
    required column, no view is registered.
    """
    for name, required_columns in NEEDED_COLUMNS.items():
        require_columns(tables[name], required_columns, name)
    milestones = status_milestones(
        tables["status_history"], blank_is_active, ignore_case
    )
    detail = task_detail(
        tables["notifications"], tables["tasks"], tables["task_text"], milestones
    )
    detail.createOrReplaceTempView("view_task_detail")
    reports = {
        "view_tasks": task_report(spark.table("view_task_detail"), ignore_case),
        "view_notifications": notification_report(tables["notifications"], ignore_case),
        "view_work_orders": work_order_report(tables["work_orders"], ignore_case),
        "view_operations": operation_report(tables["order_operations"]),
    }
    for name, report in reports.items():
        report.createOrReplaceTempView(name)
    return ["view_task_detail", *reports]

"""Individual business rules applied to full tables, including rows that the views filter out."""

from pyspark.sql import Column, DataFrame, SparkSession

from mendwork.operators.columns import project
from mendwork.plans.history import status_milestones
from mendwork.plans.tasks import distinct_tasks, with_deadlines
from mendwork.reports.views import view_task_detail
from mendwork.rules import notifications, orders, tasks
from mendwork.sources.parquet import read_table


def _project_tasks(spark: SparkSession, data_dir: str, **columns: Column) -> DataFrame:
    return project(
        read_table(spark, data_dir, "tasks"), numero_objeto="numero_objeto", **columns
    )


def _project_notifications(
    spark: SparkSession, data_dir: str, **columns: Column
) -> DataFrame:
    return project(read_table(spark, data_dir, "notifications"), nota="nota", **columns)


def _project_orders(spark: SparkSession, data_dir: str, **columns: Column) -> DataFrame:
    return project(read_table(spark, data_dir, "work_orders"), ordem="ordem", **columns)


def _compute_task_deadlines(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_deadlines(
        distinct_tasks(read_table(spark, data_dir, "tasks"), "codigo_code_medida"),
        status_milestones(read_table(spark, data_dir, "status_history")),
    )


def task_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user-facing identifier of each task."""
    return _project_tasks(spark, data_dir, nota_nr=tasks.task_identifier())


def task_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the description for each row of the task-detail view."""
    return project(
        view_task_detail(spark, data_dir),
        numero_objeto="medida_numero_objeto",
        descricao=tasks.task_description("txt_longo_telo_tx_linha", "medida_"),
    )


def task_display_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the responsible party and display status of each task."""
    return _project_tasks(spark, data_dir, **tasks.task_labels())


def task_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stage of each task."""
    return _project_tasks(
        spark, data_dir, sit_medida=tasks.task_stage(tasks.task_status())
    )


def task_backlog_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag tasks that are pending, settled or cancelled."""
    return _project_tasks(
        spark, data_dir, **tasks.task_backlog_flags(tasks.task_status())
    )


def task_due_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each task's deadline with the priority and approval time it is derived from."""
    return _compute_task_deadlines(spark, data_dir).select(
        "numero_objeto", "codigo_code_medida", "ph", "due_at"
    )


def task_closing_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each task's closing timestamp with the milestones it is derived from."""
    return _compute_task_deadlines(spark, data_dir).select(
        "numero_objeto", "msuc", "canc", "elim", "closed_at"
    )


def notification_display_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the description, responsible parties and status of each notification."""
    status = notifications.notification_status().text
    return _project_notifications(
        spark, data_dir, **notifications.notification_labels(), status=status
    )


def notification_closing_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the effective closing timestamp of each notification."""
    return _project_notifications(
        spark, data_dir, nova_data_ence=notifications.notification_closed_at()
    )


def notification_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stage of each notification."""
    stage = notifications.notification_stage(notifications.notification_status())
    return _project_notifications(spark, data_dir, sit_notas=stage)


def notification_backlog_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag notifications that are pending, settled or cancelled."""
    flags = notifications.notification_backlog_flags(
        notifications.notification_status()
    )
    return _project_notifications(spark, data_dir, **flags)


def notification_priorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag notifications that are urgent or impeded."""
    flags = notifications.notification_status().flags(notifications.PRIORITY_FLAGS)
    return _project_notifications(spark, data_dir, **flags)


def notification_suspensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag notifications that are suspended before triage and have no order."""
    flags = notifications.notification_status().flags(notifications.SUSPENDED_FLAG)
    return _project_notifications(spark, data_dir, **flags)


def notification_inconsistencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag notifications with inconsistent triage, suspension and order statuses."""
    flags = notifications.notification_status().flags(notifications.INCONSISTENCY_FLAGS)
    return _project_notifications(spark, data_dir, **flags)


def notification_shutdown_needs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag notifications that are waiting for a shutdown."""
    flags = notifications.notification_status().flags(notifications.SHUTDOWN_FLAG)
    return _project_notifications(spark, data_dir, **flags)


def notification_contingencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of each notification's contingency review."""
    outcome = notifications.notification_contingency(
        notifications.notification_status()
    )
    return _project_notifications(spark, data_dir, contingenciamento=outcome)


def order_display_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the planner and display status of each order."""
    return _project_orders(spark, data_dir, **orders.order_labels())


def order_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stage of each order."""
    return _project_orders(
        spark, data_dir, sit_ordem=orders.order_stage(orders.order_status())
    )


def order_lifecycle_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lifecycle flags of each order."""
    return _project_orders(
        spark, data_dir, **orders.order_status().flags(orders.LIFECYCLE_FLAGS)
    )

"""Filters, joins and the pivot used to build the views."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mendwork.operators.columns import project, project_prefixed
from mendwork.operators.joins import lookup_join, pad_children
from mendwork.plans.history import MILESTONES, active_statuses, status_milestones
from mendwork.plans.tasks import report_join_key
from mendwork.plans.views import DETAIL_NOTIFICATION_COLUMNS
from mendwork.reports.views import register_store_views
from mendwork.rules.notifications import is_reported_by_task
from mendwork.sources.parquet import open_folder_store, read_table


def notifications_reported_by_task(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the notifications covered by the task views."""
    return read_table(spark, data_dir, "notifications").filter(is_reported_by_task())


def notifications_reported_directly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the notifications covered by the notification view. No view includes null types."""
    return read_table(spark, data_dir, "notifications").filter(~is_reported_by_task())


def prefixed_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return notifications with the prefixed column names used in the task-detail view."""
    notifications = read_table(spark, data_dir, "notifications")
    return project_prefixed(notifications, "nota_", DETAIL_NOTIFICATION_COLUMNS)


def operations_in_english(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the main operation columns with English aliases."""
    return project(
        read_table(spark, data_dir, "order_operations"),
        order_number="ordem",
        step="operacao",
        work_centre="ct",
        crew="executantes",
        planned_hours="trabalho",
        actual_hours="trabalho_real",
    )


def milestone_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status history rows that set a milestone code."""
    history = read_table(spark, data_dir, "status_history")
    return active_statuses(history, list(MILESTONES.values()))


def milestones_by_object(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest time each object was approved, accepted, eliminated and cancelled."""
    return status_milestones(read_table(spark, data_dir, "status_history"))


def notifications_with_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join notifications to their tasks. Unmatched notifications get one null-padded row."""
    notifications = read_table(spark, data_dir, "notifications").select(
        "nota", "tipo_nota"
    )
    tasks = read_table(spark, data_dir, "tasks").select(
        F.col("numero_nota").alias("nota"), "numero_objeto", "texto_breve_medida"
    )
    return notifications.join(pad_children(tasks, notifications, ["nota"]), "nota")


def _read_task_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    tasks = read_table(spark, data_dir, "tasks")
    return tasks.select(
        "numero_objeto", report_join_key("numero_objeto").alias("object_key")
    )


def tasks_with_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join task rows to their text lines. Unmatched task rows get one null-padded row."""
    tasks = _read_task_keys(spark, data_dir)
    lines = read_table(spark, data_dir, "task_text").select(
        F.rtrim("telo_cd_objeto").alias("object_key"), "telo_qn_linha", "telo_tx_linha"
    )
    return tasks.join(pad_children(lines, tasks, ["object_key"]), "object_key").drop(
        "object_key"
    )


def tasks_with_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join task rows to their milestones. Join keys with an embedded space never match."""
    milestones = milestones_by_object(spark, data_dir)
    return lookup_join(
        _read_task_keys(spark, data_dir), milestones, ["object_key"]
    ).drop("object_key")


def stage_counts_from_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the views and count rows by report, site and stage using Spark SQL."""
    register_store_views(open_folder_store(spark, data_dir))
    return spark.sql("""
        SELECT report, cod_plat, stage, count(*) AS row_count
        FROM (
            SELECT 'tasks' AS report, cod_plat, sit_medida AS stage FROM view_tasks
            UNION ALL SELECT 'notifications', cod_plat, sit_notas FROM view_notifications
            UNION ALL SELECT 'orders', cod_plat, sit_ordem FROM view_work_orders
        )
        GROUP BY report, cod_plat, stage
        """)

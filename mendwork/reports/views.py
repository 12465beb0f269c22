"""Reporting views over a data directory, exposed as DataFrames, SQL views and stored files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mendwork.functions.paths import at_sites
from mendwork.functions.text import null_to_empty
from mendwork.loads.definitions import LOADS
from mendwork.operators.joins import union_all
from mendwork.plans import views
from mendwork.plans.history import status_milestones
from mendwork.rules import notifications, orders, tasks
from mendwork.settings import SITES
from mendwork.sources.parquet import SitePartitionedTable, open_folder_store, read_table
from mendwork.sources.scratch import create_scratch_folder
from mendwork.sources.tables import Store

# For each view with a stage: its stage column and the default label for rows matching no rule.
_CATCH_ALL_STAGES = {
    "view_tasks": ("sit_medida", tasks.UNCLASSIFIED),
    "view_notifications": ("sit_notas", notifications.UNCLASSIFIED),
    "view_work_orders": ("sit_ordem", orders.UNCLASSIFIED),
}


def view_task_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join notifications reported by task to their tasks, text lines and milestones."""
    return views.task_detail(
        read_table(spark, data_dir, "notifications"),
        read_table(spark, data_dir, "tasks"),
        read_table(spark, data_dir, "task_text"),
        status_milestones(read_table(spark, data_dir, "status_history")),
    )


def view_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the task report. Tasks repeat per text line, so count them with `task_stage_board`."""
    return views.task_report(view_task_detail(spark, data_dir))


def view_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report for notifications that are not reported by task."""
    return views.notification_report(read_table(spark, data_dir, "notifications"))


def view_work_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the work order report with each row's site, system, stage and lifecycle flags."""
    return views.work_order_report(read_table(spark, data_dir, "work_orders"))


def view_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the operations report, which lists every work order operation unchanged."""
    return views.operation_report(read_table(spark, data_dir, "order_operations"))


def register_store_views(
    store: Store,
    use_targets: bool = False,
    blank_is_active: bool = False,
    ignore_case: bool = False,
) -> list[str]:
    """Register the five views over a store's tables and return their names.

    With `use_targets`, history and text are read from the loads' targets instead of their sources.
    """
    targets = {load.source: load.target for load in LOADS} if use_targets else {}
    tables = {
        name: store.table(targets.get(name, name)).read()
        for name in views.NEEDED_COLUMNS
    }
    return views.register_views(store.spark, tables, blank_is_active, ignore_case)


def publish_reporting_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the five SQL views and return their column, row and unclassified row counts."""
    summaries = []
    for name in register_store_views(open_folder_store(spark, data_dir)):
        view = spark.table(name)
        unclassified_count = F.lit(None).cast("long")
        if name in _CATCH_ALL_STAGES:
            stage_column, default_label = _CATCH_ALL_STAGES[name]
            unclassified_count = F.count_if(F.col(stage_column) == default_label)
        summaries.append(
            view.agg(
                F.lit(name).alias("view_name"),
                F.lit(len(view.columns)).alias("column_count"),
                F.count("*").alias("row_count"),
                unclassified_count.alias("unclassified_rows"),
            )
        )
    return union_all(summaries)


def store_task_report_by_site(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    refreshed_site: str | None = SITES[0],
) -> DataFrame:
    """Write the task report partitioned by site, refresh one site and summarise the stored rows.

    Dashboards can then read a site's partition without recomputing the joins.
    """
    report = view_tasks(spark, data_dir)
    table = SitePartitionedTable(
        spark, f"{output_dir or create_scratch_folder(spark)}/task_report", "cod_plat"
    )
    table.replace(report)
    if refreshed_site is not None:
        # The prefix filter is pushed down to the notifications scan; a site code filter is not.
        table.replace_site(
            report.filter(at_sites("loc_inst", [refreshed_site])), refreshed_site
        )
    return (
        table.read(report.schema)
        .groupBy(null_to_empty("cod_plat").alias("site"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("nota_zr").alias("notification_count"),
            F.sum("pend").alias("pending_rows"),
            F.max("dt_venc").alias("latest_due"),
        )
    )

"""Notification stages, backlog, lead times, work packages and near-duplicate detection."""

from datetime import date, timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mendwork.functions.logic import any_true
from mendwork.functions.numbers import nan_to_null, or_zero
from mendwork.functions.paths import site_code
from mendwork.functions.text import is_blank, is_non_blank, words
from mendwork.functions.times import elapsed_days, month_of, time_literal
from mendwork.operators.columns import alias_columns, project
from mendwork.operators.graphs import connected_components
from mendwork.operators.joins import lookup_join, null_safe_join, union_all
from mendwork.operators.medians import exact_median
from mendwork.operators.similarity import find_earliest_similar
from mendwork.plans.orders import latest_orders, distinct_operations
from mendwork.rules import notifications as rules
from mendwork.settings import AS_OF
from mendwork.sources.parquet import read_table
from mendwork.sources.scratch import materialize

# Names of the cube's groupings, in the order of Spark's grouping ids for (site, type).
_GROUPINGS = ("site_type", "site", "type", "all")


def _read_directly_reported_notifications(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    return (
        read_table(spark, data_dir, "notifications")
        .filter(~rules.is_reported_by_task())
        .withColumn("cod_plat", site_code("local_instalacao"))
    )


def notification_stage_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stage, closing time and backlog flags of notifications not reported by task."""
    status = rules.notification_status()
    return project(
        _read_directly_reported_notifications(spark, data_dir),
        nota="nota",
        sit_notas=rules.notification_stage(status),
        nova_data_ence=rules.notification_closed_at(),
        **rules.notification_backlog_flags(status),
    )


def notification_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find urgent, impeded, suspended or inconsistent notifications, and contingency cases."""
    status = rules.notification_status()
    is_flagged = any_true(F.col(name) == 1 for name in rules.WATCH_FLAGS)
    return project(
        _read_directly_reported_notifications(spark, data_dir),
        nota="nota",
        **status.flags(rules.WATCH_FLAGS),
        contingenciamento=rules.notification_contingency(status),
    ).filter(is_flagged | F.col("contingenciamento").isNotNull())


def notification_backlog_cube(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Count pending, overdue and urgent notifications by site, by type, by both and overall."""
    is_pending = rules.notification_closed_at().isNull()
    counts = {
        "total": F.count("*"),
        "pending": F.count_if(is_pending),
        "overdue": F.count_if(
            is_pending & (F.col("data_fim_desejado") < time_literal(as_of))
        ),
        "urgent": F.count_if(
            is_pending & rules.notification_status().meets(rules.URGENT)
        ),
    }
    grouping = F.get(F.lit(list(_GROUPINGS)), F.grouping_id().cast("int"))
    return (
        _read_directly_reported_notifications(spark, data_dir)
        .cube("cod_plat", "tipo_nota")
        .agg(grouping.alias("grouped_by"), *alias_columns(counts))
        .select("grouped_by", "cod_plat", "tipo_nota", *counts)
    )


def notification_flow_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute funnel counts (order, start, finish) and median lead times per site and month."""
    keys = ["cod_plat", "created_month"]
    notifications = project(
        read_table(spark, data_dir, "notifications").filter(
            F.col("data_criacao").isNotNull()
        ),
        cod_plat=site_code("local_instalacao"),
        created_month=month_of("data_criacao"),
        created_at="data_criacao",
        ordem="ordem",
    )
    orders = latest_orders(read_table(spark, data_dir, "work_orders")).select(
        "ordem", "data_inicio_real", "data_fim_real", F.lit(True).alias("has_order")
    )
    steps = {"started": "data_inicio_real", "finished": "data_fim_real"}
    days_to_step = {
        step: F.when(
            F.col(time_col) >= F.col("created_at"), elapsed_days("created_at", time_col)
        )
        for step, time_col in steps.items()
    }
    lead_times = materialize(
        lookup_join(notifications, orders, ["ordem"]).select(
            *keys, "has_order", *alias_columns(days_to_step)
        )
    )
    counts = lead_times.groupBy(*keys).agg(
        F.count("*").alias("raised"),
        F.count("has_order").alias("with_order"),
        *(F.count(step).alias(step) for step in steps),
    )
    lead_times_by_step = lead_times.unpivot(keys, list(steps), "step", "days")

    def get_step_median(step: str) -> Column:
        return F.max(F.when(F.col("step") == step, F.col("median")))

    medians = (
        exact_median(lead_times_by_step, [*keys, "step"], "days", bin_width=1 / 24)
        .groupBy(*keys)
        .agg(
            get_step_median("started").alias("median_days_to_start"),
            get_step_median("finished").alias("median_days_to_finish"),
        )
    )
    return null_safe_join(counts, medians, keys, "left")


def shutdown_work_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total the open notifications, operations and remaining hours awaiting shutdown per site."""
    status = rules.notification_status()
    backlog = (
        _read_directly_reported_notifications(spark, data_dir)
        .filter(status.meets(rules.NEEDS_SHUTDOWN) & ~status.meets(rules.ENDED))
        .groupBy("cod_plat", "ordem")
        .agg(
            F.count("*").alias("notifications"),
            F.count_if(is_blank("ordem")).alias("unordered"),
        )
    )
    remaining_hours = or_zero(nan_to_null("trabalho")) - or_zero(
        nan_to_null("trabalho_real")
    )
    order_totals = (
        distinct_operations(
            read_table(spark, data_dir, "order_operations"), of_orders=backlog
        )
        .groupBy("ordem")
        .agg(
            F.count("*").alias("operations"),
            F.sum(F.when(nan_to_null(remaining_hours) > 0, remaining_hours)).alias(
                "hours"
            ),
        )
    )
    return (
        backlog.join(order_totals, "ordem", "left")
        .groupBy("cod_plat")
        .agg(
            F.sum("notifications").alias("notification_count"),
            F.sum("unordered").alias("without_order"),
            or_zero(F.sum("operations")).alias("operation_count"),
            or_zero(F.sum("hours")).alias("remaining_hours"),
        )
    )


def linked_work_packages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group notifications linked by shared work orders, which must be planned together.

    A package's ID is its lowest notification number. An unlinked notification is its own package.
    """
    notifications = read_table(spark, data_dir, "notifications")
    task_orders = project(
        read_table(spark, data_dir, "tasks"),
        nota="numero_nota",
        ordem="numero_ordem_manuntecao",
    ).join(notifications, "nota", "left_semi")
    links = (
        notifications.select("nota", "ordem")
        .unionByName(task_orders)
        .filter(is_non_blank("ordem"))
    )
    # Connect each order's notifications to its lowest-numbered one to avoid generating all pairs.
    anchors = links.groupBy("ordem").agg(F.min("nota").alias("anchor"))
    packages = connected_components(
        lookup_join(links, anchors, ["ordem"]).select("nota", "anchor")
    )

    combined = union_all(
        [
            project(notifications, nota="nota", package_id="nota"),
            project(packages, nota="node", package_id="component"),
            project(anchors, nota="anchor", ordem="ordem"),
        ]
    )
    members = materialize(
        combined.groupBy("nota").agg(
            F.min("package_id").alias("package_id"), F.count("ordem").alias("orders")
        )
    )
    sizes = members.groupBy("package_id").agg(
        F.count("*").alias("package_notifications"),
        F.sum("orders").alias("package_orders"),
    )
    return lookup_join(members, sizes, ["package_id"]).select("nota", *sizes.columns)


def double_reported_faults(
    spark: SparkSession,
    data_dir: str,
    within: timedelta = timedelta(days=7),
    min_overlap: Fraction = Fraction(7, 10),
) -> DataFrame:
    """Find near-duplicates of recent notifications on the same equipment, by word overlap."""
    tokenized = project(
        read_table(spark, data_dir, "notifications").filter(
            F.col("data_criacao").isNotNull() & is_non_blank("equipamento")
        ),
        id="nota",
        group="equipamento",
        time="data_criacao",
        words=F.array_distinct(words("texto_breve")),
    )
    return find_earliest_similar(tokenized, within, min_overlap).toDF(
        "nota", "first_nota", "word_overlap"
    )

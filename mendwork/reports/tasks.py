"""Task stage, deadline and backlog reports. Unlike the task report, these count each task once."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mendwork.functions.logic import first_match
from mendwork.functions.paths import site_code, system_code
from mendwork.functions.text import is_non_blank
from mendwork.functions.times import (
    calendar_days,
    day_of,
    elapsed_days,
    month_of,
    time_literal,
)
from mendwork.operators.columns import alias_columns, project
from mendwork.operators.joins import lookup_join, union_all
from mendwork.plans.history import status_milestones
from mendwork.plans.orders import latest_orders
from mendwork.plans.tasks import (
    distinct_tasks,
    with_due_dates,
    reported_tasks,
    with_deadlines,
)
from mendwork.rules import tasks as rules
from mendwork.settings import AS_OF, CALENDAR_START
from mendwork.sources.parquet import read_table

# Inclusive upper bound of each bucket, in days overdue; older tasks go in the overflow bucket.
AGE_BUCKETS = {"not_due": 0, "1-30": 30, "31-90": 90, "91-360": 360}
OVERFLOW_AGE_BUCKET = "over_360"

# Approximate percentiles have a relative rank error of at most 1 / accuracy.
PERCENTILE_ACCURACY = 10_000


def _read_tasks(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    notifications = read_table(spark, data_dir, "notifications")
    tasks = reported_tasks(
        read_table(spark, data_dir, "tasks"), notifications, *columns
    )
    return tasks.withColumn("cod_plat", site_code("local_instalacao"))


def _milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    return status_milestones(read_table(spark, data_dir, "status_history"))


def _read_tasks_with_deadlines(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    tasks = _read_tasks(spark, data_dir, "codigo_code_medida", *columns)
    return with_deadlines(tasks, _milestones(spark, data_dir))


def task_stage_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each task's stage and backlog flags."""
    status = rules.task_status()
    return _read_tasks(
        spark, data_dir, *rules.STATUS_COLUMNS, "numero_ordem_manuntecao"
    ).select(
        "numero_objeto",
        "numero_nota",
        rules.task_stage(status).alias("sit_medida"),
        *alias_columns(rules.task_backlog_flags(status)),
    )


def task_due_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each task's milestone timestamps, due date and closing timestamp."""
    return with_due_dates(
        _read_tasks(spark, data_dir, "codigo_code_medida"), _milestones(spark, data_dir)
    )


def task_backlog_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pending, settled and cancelled tasks by system (level 2), site (1) and overall (0)."""
    status = rules.task_status()
    counts = {
        "task_count": F.count("numero_objeto"),
        "pending": F.count_if(status.meets(rules.PENDING)),
        "settled": F.count_if(status.meets(rules.SETTLED)),
        "cancelled": F.count_if(status.meets(rules.CANCELLED)),
        "no_status": F.count("numero_objeto") - F.count(status.text),
    }
    level = 2 - F.grouping("cod_plat") - F.grouping("cod_sist")
    # A placeholder row ensures the rollup emits a grand total even when there are no tasks.
    placeholder_row = spark.range(0, 1, numPartitions=1).select()
    return (
        union_all(
            [_read_tasks(spark, data_dir, *rules.STATUS_COLUMNS), placeholder_row]
        )
        .withColumn("cod_sist", system_code("local_instalacao"))
        .rollup("cod_plat", "cod_sist")
        .agg(level.alias("rollup_level"), *alias_columns(counts))
        .filter((F.col("task_count") > 0) | (F.col("rollup_level") == 0))
        .select("rollup_level", "cod_plat", "cod_sist", *counts)
    )


def overdue_task_ageing(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Count pending tasks per site, bucketed by calendar days overdue."""
    days_overdue = calendar_days("due_at", F.lit(as_of))
    buckets = [
        (days_overdue <= max_days, bucket) for bucket, max_days in AGE_BUCKETS.items()
    ]
    bucket = first_match(
        [(days_overdue.isNull(), "no_due_date"), *buckets], OVERFLOW_AGE_BUCKET
    )
    return (
        _read_tasks_with_deadlines(spark, data_dir, *rules.STATUS_COLUMNS)
        .filter(rules.task_status().meets(rules.PENDING))
        .groupBy("cod_plat", bucket.alias("age_band"))
        .agg(F.count("*").alias("task_count"), F.min("due_at").alias("oldest_due"))
    )


def task_deadline_compliance(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute the on-time acceptance rate of due, non-withdrawn tasks per site and month."""
    accepted_at = F.col("msuc")
    due_at = F.col("due_at")
    closed_at = F.col("closed_at")
    eligible_count = F.col("on_time") + F.col("late") + F.col("still_open")
    return (
        _read_tasks_with_deadlines(spark, data_dir)
        .filter(due_at < time_literal(as_of))
        .groupBy("cod_plat", month_of(due_at).alias("due_month"))
        .agg(
            F.count_if(accepted_at <= due_at).alias("on_time"),
            F.count_if(accepted_at > due_at).alias("late"),
            F.count_if(accepted_at.isNull() & closed_at.isNotNull()).alias("withdrawn"),
            F.count_if(closed_at.isNull()).alias("still_open"),
        )
        .withColumn("on_time_share", F.try_divide("on_time", eligible_count))
    )


def daily_task_backlog(
    spark: SparkSession,
    data_dir: str,
    start: date = CALENDAR_START,
    as_of: date = AS_OF,
) -> DataFrame:
    """Count tasks opened, closed and still open per site and day, including inactive days."""
    tasks = _read_tasks_with_deadlines(spark, data_dir, "data_criacao").filter(
        F.col("local_instalacao").isNotNull() & F.col("data_criacao").isNotNull()
    )
    opened_on = day_of("data_criacao")
    closed_on = F.when(
        F.col("closed_at").isNotNull(), F.greatest(day_of("closed_at"), opened_on)
    )
    events = tasks.select(
        "cod_plat", opened_on.alias("opened"), closed_on.alias("closed")
    ).unpivot("cod_plat", ["opened", "closed"], "move", "backlog_day")
    calendar = F.explode(F.sequence(F.lit(start), F.lit(as_of - timedelta(days=1))))
    date_spine = tasks.select("cod_plat").distinct().withColumn("backlog_day", calendar)

    # Each window partition has at most one row per calendar day.
    cumulative_window = Window.partitionBy("cod_plat").orderBy("backlog_day")
    return (
        union_all([events, date_spine])
        .filter(F.col("backlog_day") < F.lit(as_of))
        .groupBy("cod_plat", "backlog_day")
        .agg(
            *(
                F.count_if(F.col("move") == event).alias(event)
                for event in ("opened", "closed")
            )
        )
        .withColumn(
            "open_at_end",
            F.sum(F.col("opened") - F.col("closed")).over(cumulative_window),
        )
        .filter(F.col("backlog_day") >= F.lit(start))
    )


def task_survival_curve(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Estimate the Kaplan-Meier probability that a task is unfinished, by priority and age in days.

    Open tasks are right-censored: they count as at risk only for as long as they were observed.
    """
    created_at = F.col("data_criacao")
    finished_at = F.col("data_conclusao")
    is_finished = finished_at < time_literal(as_of)
    observed_until = F.when(is_finished, finished_at).otherwise(time_literal(as_of))
    counts_by_age = (
        distinct_tasks(
            read_table(spark, data_dir, "tasks"),
            "codigo_code_medida",
            "data_criacao",
            "data_conclusao",
        )
        .filter(
            (created_at < time_literal(as_of))
            & (finished_at.isNull() | (finished_at >= created_at))
        )
        .groupBy(
            F.coalesce(rules.task_priority(), F.lit("other")).alias("priority"),
            calendar_days(created_at, observed_until).alias("age_days"),
        )
        .agg(F.count("*").alias("tasks"), F.count_if(is_finished).alias("finished"))
    )
    window = Window.partitionBy("priority")
    conditional_survival = 1 - F.col("finished") / F.col("at_risk")
    return (
        counts_by_age.withColumn(
            "at_risk", F.sum("tasks").over(window.orderBy(F.desc("age_days")))
        )
        .filter(F.col("finished") > 0)
        .select(
            "priority",
            "age_days",
            "at_risk",
            "finished",
            F.product(conditional_survival)
            .over(window.orderBy("age_days"))
            .alias("survival"),
        )
    )


def pending_tasks_with_closed_orders(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return pending tasks whose work order is closed, with the days since it closed."""
    pending_tasks = (
        _read_tasks(spark, data_dir, *rules.STATUS_COLUMNS, "numero_ordem_manuntecao")
        .filter(
            rules.task_status().meets(rules.PENDING)
            & is_non_blank("numero_ordem_manuntecao")
        )
        .select("numero_objeto", F.col("numero_ordem_manuntecao").alias("ordem"))
    )
    closed_orders = project(
        latest_orders(read_table(spark, data_dir, "work_orders")),
        ordem="ordem",
        closed_at=F.coalesce("data_ente", "data_ence"),
    ).filter(F.col("closed_at") < time_literal(as_of))
    return lookup_join(pending_tasks, closed_orders, ["ordem"], "inner").select(
        "numero_objeto",
        "ordem",
        "closed_at",
        calendar_days("closed_at", F.lit(as_of)).alias("days_waiting"),
    )


def approx_completion_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate p50, p90 and p99 task completion times per site, in days."""
    percentiles = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}
    days = elapsed_days("data_criacao", "data_conclusao")
    estimates = F.percentile_approx(
        days, list(percentiles.values()), PERCENTILE_ACCURACY
    )
    return (
        _read_tasks(spark, data_dir, "data_criacao", "data_conclusao")
        .filter(F.col("data_conclusao") >= F.col("data_criacao"))
        .groupBy("cod_plat")
        .agg(
            F.count("*").alias("task_count"),
            *(estimates[index].alias(name) for index, name in enumerate(percentiles)),
        )
    )

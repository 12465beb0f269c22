"""Audits of the space-delimited status strings and the rules that classify them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mendwork.functions.text import concat_lenient, split_non_empty, strip_spaces
from mendwork.operators.columns import project
from mendwork.operators.joins import union_all
from mendwork.plans.history import MILESTONES, status_changes
from mendwork.plans.tasks import distinct_tasks, reported_tasks
from mendwork.rules import notifications as notification_rules
from mendwork.rules import orders as order_rules
from mendwork.rules import tasks as task_rules
from mendwork.sources.parquet import read_table
from mendwork.sources.scratch import materialize

# Maps each entity to its table and its system and user status columns.
ENTITIES = {
    "task": ("tasks", task_rules.STATUS_COLUMNS),
    "notification": ("notifications", notification_rules.STATUS_COLUMNS),
    "order": ("work_orders", order_rules.STATUS_COLUMNS),
}


def _count_statuses(dfs_by_entity: dict[str, DataFrame]) -> DataFrame:
    """Count rows by entity, system status and user status."""
    keys = ["entity", "system_status", "user_status"]
    statuses_df = union_all(
        df.select(F.lit(entity), *ENTITIES[entity][1]).toDF(*keys)
        for entity, df in dfs_by_entity.items()
    )
    return statuses_df.groupBy(*keys).agg(F.count("*").alias("row_count"))


def _read_reported_entities(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the tasks and notifications that the reports classify."""
    notifications_df = read_table(spark, data_dir, "notifications")
    tasks_df = reported_tasks(
        read_table(spark, data_dir, "tasks"),
        notifications_df,
        *task_rules.STATUS_COLUMNS,
        "numero_ordem_manuntecao",
    )
    return tasks_df, notifications_df.filter(~notification_rules.is_reported_by_task())


def unclassified_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find status combinations that match no stage rule, so the rules or records can be fixed."""
    tasks_df, notifications_df = _read_reported_entities(spark, data_dir)
    orders_df = read_table(spark, data_dir, "work_orders")

    task_stage = task_rules.task_stage(task_rules.task_status())
    stage = notification_rules.notification_stage(
        notification_rules.notification_status()
    )
    order_stage = order_rules.order_stage(order_rules.order_status())
    return _count_statuses(
        {
            "task": tasks_df.filter(task_stage == task_rules.UNCLASSIFIED),
            "notification": notifications_df.filter(
                stage == notification_rules.UNCLASSIFIED
            ),
            "order": orders_df.filter(order_stage == order_rules.UNCLASSIFIED),
        }
    )


def stages_against_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pending, settled and cancelled records by stage to expose stage/flag inconsistencies.

    Stages and backlog flags follow separate rules. For example, an edited notification counts as
    settled while its stage is awaiting triage, and a rejected task stays pending.
    """
    tasks_df, notifications_df = _read_reported_entities(spark, data_dir)
    task_status = task_rules.task_status()
    notification_status = notification_rules.notification_status()
    classified_df = project(
        tasks_df,
        entity=F.lit("task"),
        stage=task_rules.task_stage(task_status),
        **task_rules.task_backlog_flags(task_status),
    ).unionByName(
        project(
            notifications_df,
            entity=F.lit("notification"),
            stage=notification_rules.notification_stage(notification_status),
            **notification_rules.notification_backlog_flags(notification_status),
        )
    )
    return classified_df.groupBy("entity", "stage").agg(
        F.count("*").alias("records"),
        F.sum("pend").alias("pending"),
        F.sum("quit").alias("settled"),
        F.sum("canc").alias("cancelled"),
    )


def status_code_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each status code's exact matches and its substring-only matches inside longer codes.

    To avoid a pairwise comparison of codes, each distinct status is exploded into the substrings
    of its codes that have the length of some code. Substrings that never occur as a whole code are
    dropped after aggregation.
    """
    tables = {
        entity: read_table(spark, data_dir, table)
        for entity, (table, _) in ENTITIES.items()
    }
    codes = split_non_empty(
        concat_lenient("system_status", "user_status", separator=" "), " "
    )
    statuses_df = materialize(_count_statuses(tables)).withColumn("codes", codes)
    lengths_df = statuses_df.select(F.explode("codes").alias("code")).agg(
        F.collect_set(F.length("code"))
    )

    substrings = F.array_distinct(F.flatten(F.transform("codes", _code_substrings)))
    is_exact_match = F.array_contains("codes", F.col("code"))
    return (
        statuses_df.withColumn("lengths", lengths_df.scalar())
        .withColumn("code", F.explode(substrings))
        .groupBy("entity", "code")
        .agg(
            F.sum(F.when(is_exact_match, F.col("row_count"))).alias("rows_with_code"),
            F.sum(F.when(is_exact_match, 0).otherwise(F.col("row_count"))).alias(
                "hidden_matches"
            ),
        )
        .filter(F.col("rows_with_code").isNotNull())
    )


def _code_substrings(code: Column) -> Column:
    """Return all substrings of `code` whose length is in the `lengths` column."""

    def get_substrings(length: Column) -> Column:
        starts = F.sequence(F.lit(1), F.length(code) - length + 1)
        return F.transform(starts, lambda start: F.substring(code, start, length))

    return F.flatten(
        F.transform(F.filter("lengths", lambda n: n <= F.length(code)), get_substrings)
    )


def task_status_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tasks whose status string and history disagree on whether a milestone code is active."""
    codes = list(MILESTONES.values())
    status = task_rules.task_status().text
    task_codes_df = (
        distinct_tasks(read_table(spark, data_dir, "tasks"), *task_rules.STATUS_COLUMNS)
        .filter(status.isNotNull())
        .withColumn("code", F.explode(F.lit(codes)))
        .select(
            "numero_objeto",
            "code",
            F.array_contains(split_non_empty(status, " "), F.col("code")).alias(
                "in_status"
            ),
            strip_spaces("numero_objeto").alias("object_key"),
        )
    )
    history_codes_df = (
        status_changes(read_table(spark, data_dir, "status_history"))
        .filter(F.col("code").isin(codes))
        .groupBy(strip_spaces("object_key").alias("object_key"), "code")
        .agg(
            F.max("changed_at").alias("last_change"),
            F.max(F.when(~F.col("sets"), F.col("changed_at"))).alias("last_cleared"),
        )
    )
    in_history = ~F.col("last_change").eqNullSafe(F.col("last_cleared"))
    return (
        task_codes_df.join(history_codes_df, ["object_key", "code"], "left")
        .filter(F.col("in_status") != in_history)
        .select(
            "numero_objeto",
            "code",
            "in_status",
            in_history.alias("in_history"),
            "last_change",
        )
    )

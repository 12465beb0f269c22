"""Task status history reports. The history may be heavily skewed towards a single object.

Hot keys are detected by sampling unless passed as `hot_objects`. Other objects are partitioned by
a fixed row count, so a longer history produces more Spark tasks rather than larger ones.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mendwork.functions.times import SECONDS_PER_HOUR, elapsed_days, elapsed_seconds
from mendwork.operators.columns import project
from mendwork.operators.hot_keys import apply_with_hot_key_isolation
from mendwork.operators.medians import exact_median
from mendwork.operators.ordered import collapse_runs, with_previous
from mendwork.plans.history import status_changes
from mendwork.sources.parquet import read_table


def _read_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return status_changes(read_table(spark, data_dir, "status_history"))


def status_periods(
    spark: SparkSession, data_dir: str, hot_objects: Collection[str] | None = None
) -> DataFrame:
    """Return active periods per object and status. Deactivation takes precedence on time ties."""
    changes = _read_status_changes(spark, data_dir)
    return apply_with_hot_key_isolation(
        changes, ["object_key"], _active_periods, hot_objects
    )


def _active_periods(changes: DataFrame, sliced: bool) -> DataFrame:
    keys = ["object_key", "code"]
    deduplicated = changes.groupBy(*keys, "changed_at").agg(
        F.every("sets").alias("sets")
    )
    return (
        collapse_runs(deduplicated, keys, "changed_at", "sets", sliced)
        .filter("sets")
        .select(
            *keys,
            F.col("run_start").alias("active_from"),
            F.col("run_end").alias("active_to")
        )
    )


def status_transitions(
    spark: SparkSession, data_dir: str, hot_objects: Collection[str] | None = None
) -> DataFrame:
    """Compute the count and mean duration of each status transition to reveal delays and rework."""
    activations = _read_status_changes(spark, data_dir).filter("sets").drop("sets")
    mean_seconds = F.sum("seconds").cast("double") / F.sum("transitions")
    return (
        apply_with_hot_key_isolation(
            activations, ["object_key"], _transitions_per_object, hot_objects
        )
        .groupBy("from_code", "to_code")
        .agg(
            F.sum("transitions").alias("transitions"),
            F.count("*").alias("objects"),
            (mean_seconds / SECONDS_PER_HOUR).alias("mean_hours"),
        )
    )


def _transitions_per_object(settings: DataFrame, sliced: bool) -> DataFrame:
    wait_seconds = elapsed_seconds("previous.changed_at", "changed_at")
    return (
        with_previous(
            settings.distinct(), ["object_key"], ["changed_at", "code"], sliced
        )
        .filter(F.col("previous").isNotNull())
        .withColumns({"from_code": F.col("previous.code"), "to_code": F.col("code")})
        .groupBy("object_key", "from_code", "to_code")
        .agg(F.count("*").alias("transitions"), F.sum(wait_seconds).alias("seconds"))
    )


def task_process_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each process variant (status sequence) with its object count and median duration.

    A variant lists each code once, by first activation, so the number of codes bounds its length.
    """
    sorted_statuses = F.sort_array(F.collect_list(F.struct("reached_at", "code")))
    variants = (
        _read_status_changes(spark, data_dir)
        .filter("sets")
        .groupBy("object_key", "code")
        .agg(F.min("changed_at").alias("reached_at"))
        .groupBy("object_key")
        .agg(
            F.array_join(sorted_statuses["code"], ">").alias("route"),
            elapsed_days(F.min("reached_at"), F.max("reached_at")).alias("days"),
        )
    )
    return project(
        exact_median(variants, ["route"], "days", bin_width=1 / 24),
        route="route",
        objects="value_count",
        median_days="median",
    )

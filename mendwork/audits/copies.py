"""Source-to-target reconciliation audits for the loaded tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mendwork.functions.logic import first_match
from mendwork.functions.numbers import or_zero
from mendwork.functions.paths import at_sites
from mendwork.functions.times import month_of, time_literal
from mendwork.loads.control import ControlTable
from mendwork.loads.definitions import (
    EQUIPMENT,
    HISTORY,
    LOCATIONS,
    UpsertLoad,
    read_scoped_tasks,
)
from mendwork.operators.changes import latest_per_key
from mendwork.operators.columns import alias_columns
from mendwork.operators.joins import lookup_join, semi_join
from mendwork.plans.history import change_coverage
from mendwork.settings import SITES
from mendwork.sources.parquet import open_folder_store
from mendwork.sources.tables import Store


def reconcile(
    load: UpsertLoad, store: Store, sites: Sequence[str] = SITES
) -> DataFrame:
    """Compare an upsert target with its source and classify each key in a `finding` column.

    `behind_mark` flags missing and stale keys that are behind the watermark, so no incremental
    load will fix them.
    """
    watermark = time_literal(ControlTable(store).mark(load.name))
    in_scope = at_sites(load.path, sites)
    changed_at = F.col(load.change_time)
    source_by_key, target_by_key = (
        store.table(name).read().filter(F.col(load.key).isNotNull()).groupBy(load.key)
        for name in (load.source, load.target)
    )
    comparison_df = source_by_key.agg(
        F.max(F.when(in_scope, changed_at)).alias("source_time"),
        F.count_if(in_scope).alias("scoped_rows"),
    ).join(
        target_by_key.agg(
            F.max(changed_at).alias("target_time"), F.count("*").alias("target_rows")
        ),
        load.key,
        "full",
    )

    source_time = F.col("source_time")
    finding = first_match(
        [
            (F.col("scoped_rows").isNull(), "deleted"),
            (F.col("scoped_rows") == 0, "out_of_scope"),
            (F.col("target_rows").isNull(), "missing"),
            (F.col("target_rows") > 1, "doubled"),
            (
                F.coalesce(source_time > F.col("target_time"), source_time.isNotNull()),
                "stale",
            ),
        ],
        "current",
    )
    is_behind_watermark = F.coalesce(source_time <= watermark, watermark.isNotNull())
    return comparison_df.select(
        load.key,
        source_time,
        "target_time",
        or_zero("target_rows").alias("target_rows"),
        finding.alias("finding"),
        (finding.isin("missing", "stale") & is_behind_watermark).alias("behind_mark"),
    )


def reconcile_equipment(
    spark: SparkSession, data_dir: str, sites: Sequence[str] = SITES
) -> DataFrame:
    """Flag equipment that is missing, stale or duplicated in the target, or deleted at source."""
    return reconcile(EQUIPMENT, open_folder_store(spark, data_dir), sites)


def reconcile_locations(
    spark: SparkSession, data_dir: str, sites: Sequence[str] = SITES
) -> DataFrame:
    """Flag locations that are missing, stale or duplicated in the target, or deleted at source."""
    return reconcile(LOCATIONS, open_folder_store(spark, data_dir), sites)


def reconcile_history(
    spark: SparkSession, data_dir: str, sites: Sequence[str] = SITES
) -> DataFrame:
    """Count in-scope status changes that are missing or duplicated in the target, by arrival month.

    Use this to decide whether a backfill or repair is needed. A redelivered change is counted once,
    in the month it first arrived; changes without a change time are grouped under a null month.
    """
    store = open_folder_store(spark, data_dir)
    source_df, target_df = (
        store.table(name).read() for name in (HISTORY.source, HISTORY.target)
    )
    return (
        semi_join(
            change_coverage(source_df, target_df),
            read_scoped_tasks(store, sites),
            ["object_key"],
        )
        .groupBy(month_of("first_arrival").alias("arrival_month"))
        .agg(
            F.count("*").alias("changes"),
            F.count_if(F.col("copies") == 0).alias("missing"),
            F.count_if(F.col("copies") > 1).alias("repeated"),
        )
    )


def equipment_column_changes(
    spark: SparkSession, data_dir: str, sites: Sequence[str] = SITES
) -> DataFrame:
    """Count the target values that the next equipment load would change or set to null, by column.

    Loads also overwrite with nulls, so this gives early warning when a source stops populating a
    column.
    """
    store = open_folder_store(spark, data_dir)
    changes_df = EQUIPMENT.extract(
        store, ControlTable(store).mark(EQUIPMENT.name), sites
    )
    value_columns = changes_df.drop(EQUIPMENT.key).columns
    updates_df = latest_per_key(
        changes_df, [EQUIPMENT.key], EQUIPMENT.change_time
    ).select(EQUIPMENT.key, F.struct(*value_columns).alias("new"))
    column_stats = []
    for name in value_columns:
        old, new = F.col(name), F.col("new")[name]
        counts = {
            "column_name": F.lit(name),
            "overwritten_rows": F.count("*"),
            "changed_rows": F.count_if(~old.eqNullSafe(new)),
            "wiped_rows": F.count_if(old.isNotNull() & new.isNull()),
        }
        column_stats.append(F.struct(*alias_columns(counts)))
    return (
        lookup_join(
            store.table(EQUIPMENT.target).read(), updates_df, [EQUIPMENT.key], "inner"
        )
        .agg(F.array(*column_stats).alias("effects"))
        .select(F.inline("effects"))
    )

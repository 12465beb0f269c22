"""Maintenance jobs for the target tables and the milestone table derived from status history."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mendwork.functions.logic import first_match
from mendwork.loads.control import ControlTable
from mendwork.loads.definitions import EQUIPMENT, HISTORY, read_scoped_tasks
from mendwork.operators.changes import (
    INSERT,
    KEEP,
    UPDATE,
    changed_after,
    changed_before,
    repartition_by_change_time,
    latest_per_key,
)
from mendwork.operators.columns import cast_to_schema, nulls_to_blank
from mendwork.operators.joins import semi_join, anti_join
from mendwork.plans.history import (
    MILESTONES,
    restore_nulls,
    status_milestones,
    with_change_key,
)
from mendwork.settings import SITES
from mendwork.sources.parquet import open_store, read_table

logger = logging.getLogger(__name__)

MILESTONE_TABLE = "milestones"


def repair_equipment_target(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sites: Sequence[str] = SITES,
) -> DataFrame:
    """Rewrite the equipment target with the latest version of each key across source and target.

    This fixes missing, stale and duplicate keys that incremental loads cannot repair. Rows with a
    null key are preserved, and the watermark is unchanged.
    """
    store = open_store(spark, data_dir, output_dir)
    table = store.table(EQUIPMENT.target)
    has_key = F.col(EQUIPMENT.key).isNotNull()
    versions_df = (
        table.read().unionByName(EQUIPMENT.extract(store, None, sites)).filter(has_key)
    )
    latest_df = latest_per_key(versions_df, [EQUIPMENT.key], EQUIPMENT.change_time)
    table.replace(latest_df.unionByName(table.read().filter(~has_key)))
    return table.read()


def repair_history_target(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rewrite the history target, restoring blanks to nulls and deduplicating replayed rows."""
    table = open_store(spark, data_dir, output_dir).table(HISTORY.target)
    original_df = table.read()
    row_count = table.replace(
        repartition_by_change_time(
            restore_nulls(original_df).distinct(), HISTORY.change_time
        )
    )
    logger.info(
        "%s: removed %d rows, kept %d",
        HISTORY.target,
        original_df.count() - row_count,
        row_count,
    )
    return table.read()


def backfill_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sites: Sequence[str] = SITES,
) -> DataFrame:
    """Append and return changes before the watermark that are missing from the history target.

    Incremental loads miss changes that arrive late, have no change timestamp, or belong to a
    notification that entered scope afterwards. The watermark is unchanged.
    """
    store = open_store(spark, data_dir, output_dir)
    target = store.table(HISTORY.target)
    source_df = cast_to_schema(store.table(HISTORY.source).read(), HISTORY.schema)
    watermark = ControlTable(store).mark(HISTORY.name)
    candidates_df = (
        source_df
        if watermark is None
        else changed_before(source_df, HISTORY.change_time, watermark)
    )

    in_scope_df = semi_join(
        with_change_key(candidates_df), read_scoped_tasks(store, sites), ["object_key"]
    )
    unmatched_df = anti_join(in_scope_df, with_change_key(target.read()), ["change"])
    backfill_df = nulls_to_blank(
        unmatched_df.select(source_df.columns), HISTORY.keep_null
    ).distinct()
    return (
        target.read_last_write() if target.append(backfill_df) else backfill_df.limit(0)
    )


def merge_milestones(stored_df: DataFrame, new_history_df: DataFrame) -> DataFrame:
    """Merge new history rows into stored milestones and set each object's `refresh_action`.

    Milestone timestamps never decrease, so late-arriving and duplicate rows are safe to merge.
    """
    old_df = stored_df.select("object_key", F.struct(*MILESTONES).alias("old"))
    latest_times = [
        F.greatest(name, F.col("old")[name]).alias(name) for name in MILESTONES
    ]
    action = first_match(
        [
            (F.col("old").isNull(), INSERT),
            (F.col("old") != F.struct(*latest_times), UPDATE),
        ],
        KEEP,
    )
    return old_df.join(status_milestones(new_history_df), "object_key", "full").select(
        "object_key", *latest_times, action.alias("refresh_action")
    )


def refresh_milestones(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the milestone table from new history rows.

    The first run builds the table from the history up to the history load's watermark. After that
    the table tracks its own watermark, so it is independent of when the history load runs.
    """
    store = open_store(spark, data_dir, output_dir)
    table = store.table(MILESTONE_TABLE)
    control = ControlTable(store)
    history_df = store.table(HISTORY.source).read()
    watermarks = control.marks()
    if table.exists():
        watermark = watermarks.get(MILESTONE_TABLE)
    else:
        watermark = watermarks.get(HISTORY.name)
        initial_df = (
            changed_before(history_df, HISTORY.change_time, watermark)
            if watermark
            else history_df.limit(0)
        )
        table.replace(status_milestones(initial_df))

    changes_df = changed_after(
        history_df, HISTORY.change_time, watermark, inclusive=True
    )
    table.replace(merge_milestones(table.read(), changes_df))
    control.advance(
        {
            MILESTONE_TABLE: changes_df.agg(F.max(HISTORY.change_time)).first()[0]
            or watermark
        }
    )
    return table.read()


def milestones_from_old_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive milestones from a legacy history target with blanks for nulls and mixed-case codes."""
    history_df = restore_nulls(read_table(spark, data_dir, HISTORY.target))
    return status_milestones(history_df, ignore_case=True).filter(
        F.col("object_key") != ""
    )

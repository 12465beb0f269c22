"""Change detection, incremental append and upsert operators."""

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from mendwork.functions.logic import any_true, first_match
from mendwork.functions.times import time_literal
from mendwork.operators.columns import alias_columns, align_by_name
from mendwork.operators.joins import lookup_join, null_safe_join, anti_join

ACTION_COLUMN = "change_action"
INSERT = "insert"
UPDATE = "update"
KEEP = "keep"
REJECTED = "rejected"
ALREADY_STORED_COLUMN = "already_stored"


def changed_after(
    rows: DataFrame, change_time: str, mark: datetime | None, inclusive: bool = False
) -> DataFrame:
    """Return rows changed after the watermark `mark`, or at or after it if `inclusive`.

    Without a watermark this is a full load, which includes rows with a null change time.
    """
    if mark is None:
        return rows
    changed_at = F.col(change_time)
    watermark = time_literal(mark)
    return rows.filter(changed_at >= watermark if inclusive else changed_at > watermark)


def changed_before(rows: DataFrame, change_time: str, mark: datetime) -> DataFrame:
    """Return rows whose change time is null or earlier than the watermark `mark`."""
    changed_at = F.col(change_time)
    return rows.filter(changed_at.isNull() | (changed_at < time_literal(mark)))


def repartition_by_change_time(rows: DataFrame, change_time: str) -> DataFrame:
    """Range-partition and sort by change time so that watermark filters can skip files.

    A row hash breaks ties, so rows with the same timestamp can be spread across tasks.
    """
    partitioned = rows.repartitionByRange(change_time, F.xxhash64(*rows.columns))
    return partitioned.sortWithinPartitions(change_time)


def version_order_columns(
    rows: DataFrame, keys: Sequence[str], change_time: str
) -> list[str]:
    """Return the columns that order a key's versions: change time, then other non-key columns."""
    excluded = {name.lower() for name in (*keys, change_time)}
    return [
        change_time,
        *(name for name in rows.columns if name.lower() not in excluded),
    ]


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], change_time: str, **extra_aggs: Column
) -> DataFrame:
    """Return the latest version of each key by `version_order_columns`, with nulls lowest.

    Uses an aggregate rather than a window so that a hot key's versions are partially aggregated
    before the shuffle. `extra_aggs` are additional aggregates over all versions of the key.
    """
    latest = F.max(F.struct(*version_order_columns(rows, keys, change_time))).alias(
        "_latest"
    )
    return (
        rows.groupBy(*keys)
        .agg(latest, *alias_columns(extra_aggs))
        .select(*keys, "_latest.*", *extra_aggs)
        .select(*rows.columns, *extra_aggs)
    )


def classify_changes(
    source: DataFrame, target: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add a `change_action` column that classifies each source row by its key alone.

    Null keys are rejected, keys present in the target are updates, and the rest are inserts.
    """
    existing = target.select(*keys).distinct().withColumn("_known", F.lit(True))
    has_null_key = any_true(F.col(key).isNull() for key in keys)
    action = first_match([(has_null_key, REJECTED), (F.col("_known"), UPDATE)], INSERT)
    return lookup_join(source, existing, keys).select(
        *source.columns, action.alias(ACTION_COLUMN)
    )


def apply_updates(
    target: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    only_newer_by: str | None = None,
    keep_later_by: str | None = None,
) -> DataFrame:
    """Overwrite each target row with the values of its matching update, including nulls.

    `updates` must have one row per key. Unmatched rows and target-only columns are unchanged.
    If `only_newer_by` names a change time column, an update applies only if it ranks higher by
    `version_order_columns`. If `keep_later_by` names one, a target row that is later than its
    update is unchanged; null counts as earliest.
    """
    if only_newer_by is None:
        columns = updates.drop(*keys).columns
    else:
        columns = version_order_columns(updates, keys, only_newer_by)
    update = F.col("_update")
    condition = (
        update.isNotNull() if only_newer_by is None else update > F.struct(*columns)
    )
    if keep_later_by is not None:
        target_time = F.col(keep_later_by)
        condition &= target_time.isNull() | (target_time <= update[keep_later_by])
    assignments = {
        name: F.when(condition, update[name]).otherwise(F.col(name)) for name in columns
    }
    return (
        lookup_join(
            target, updates.select(*keys, F.struct(*columns).alias("_update")), keys
        )
        .withColumns(assignments)
        .select(*target.columns)
    )


def write_merged(
    target: DataFrame,
    keys: Sequence[str],
    updates: DataFrame,
    inserts: DataFrame,
    keep_later_by: str | None,
    write: Callable[[DataFrame], object],
) -> int:
    """Apply updates and inserts, pass the result to `write`, and return the updated row count."""
    flag, observation = "_overwritten", Observation()
    existing = target.withColumn(flag, F.lit(False))
    incoming = updates.withColumn(flag, F.lit(True))
    updated = apply_updates(existing, incoming, keys, keep_later_by=keep_later_by)
    merged = updated.unionByName(align_by_name(inserts, updated.schema))
    write(merged.observe(observation, F.count_if(flag).alias("rows")).drop(flag))
    return observation.get["rows"]


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    change_time: str,
    only_newer: bool = False,
) -> DataFrame:
    """Merge the latest source version of each key into the target.

    Matched rows are overwritten, new keys are inserted once, and nothing is deleted. Source rows
    with a null key are dropped. With `only_newer`, an older version never replaces a newer one,
    so the result does not depend on the order in which sources are merged.
    """
    latest = latest_per_key(source.dropna(subset=list(keys)), keys, change_time)
    updated = apply_updates(target, latest, keys, change_time if only_newer else None)
    return updated.unionByName(
        anti_join(latest, target, keys), allowMissingColumns=True
    )


def flag_stored_rows(rows: DataFrame, target: DataFrame) -> DataFrame:
    """Add an `already_stored` flag that is true if a row matches a target row on all its columns."""
    existing = (
        target.select(*rows.columns)
        .distinct()
        .withColumn(ALREADY_STORED_COLUMN, F.lit(True))
    )
    return null_safe_join(rows, existing, rows.columns, "left").fillna(
        {ALREADY_STORED_COLUMN: False}
    )


def incremental_append(
    target: DataFrame,
    source: DataFrame,
    change_time: str,
    mark: datetime | None,
    inclusive: bool = False,
) -> DataFrame:
    """Append source rows changed after the watermark, skipping those already in the target."""
    incoming = changed_after(source, change_time, mark, inclusive)
    existing = changed_after(target, change_time, mark, inclusive)
    inserts = (
        flag_stored_rows(incoming, existing)
        .filter(~F.col(ALREADY_STORED_COLUMN))
        .drop(ALREADY_STORED_COLUMN)
    )
    return target.unionByName(inserts, allowMissingColumns=True)

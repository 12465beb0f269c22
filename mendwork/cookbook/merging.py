"""Change detection and merge steps for incrementally loading a target table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mendwork.loads.control import ControlTable
from mendwork.loads.definitions import EQUIPMENT, HISTORY, LOCATIONS, UpsertLoad
from mendwork.loads.previews import preview_pending_changes
from mendwork.operators.changes import (
    ACTION_COLUMN,
    apply_updates,
    classify_changes,
    incremental_append,
    latest_per_key,
    upsert,
)
from mendwork.operators.columns import align_by_position, cast_to_schema
from mendwork.operators.joins import lookup_join, union_all, semi_join, anti_join
from mendwork.settings import SITES
from mendwork.sources.parquet import open_folder_store, open_store, read_table
from mendwork.sources.tables import Store


def _read_changes_and_target(
    store: Store, load: UpsertLoad
) -> tuple[DataFrame, DataFrame]:
    """Return the latest changed record per key and the load's current target table."""
    watermark = ControlTable(store).mark(load.name)
    changes = load.extract(store, watermark, SITES).dropna(subset=load.key)
    return (
        latest_per_key(changes, [load.key], load.change_time),
        store.table(load.target).read(),
    )


def location_change_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each changed location as an insert or an update."""
    changes, target = _read_changes_and_target(
        open_folder_store(spark, data_dir), LOCATIONS
    )
    return classify_changes(changes, target, [LOCATIONS.key])


def outdated_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current values of the target location rows that the next load will update."""
    changes, target = _read_changes_and_target(
        open_folder_store(spark, data_dir), LOCATIONS
    )
    return semi_join(target, changes, [LOCATIONS.key])


def location_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the new values for each target location row that the next load will update."""
    changes, target = _read_changes_and_target(
        open_folder_store(spark, data_dir), LOCATIONS
    )
    return lookup_join(target.select(LOCATIONS.key), changes, [LOCATIONS.key], "inner")


def new_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changed locations that are not yet in the target table."""
    changes, target = _read_changes_and_target(
        open_folder_store(spark, data_dir), LOCATIONS
    )
    return anti_join(changes, target, [LOCATIONS.key])


def locations_after_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target location table with only the updates applied."""
    changes, target = _read_changes_and_target(
        open_folder_store(spark, data_dir), LOCATIONS
    )
    return apply_updates(target, changes, [LOCATIONS.key])


def locations_after_inserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target location table with only the inserts applied."""
    changes, target = _read_changes_and_target(
        open_folder_store(spark, data_dir), LOCATIONS
    )
    return union_all([target, anti_join(changes, target, [LOCATIONS.key])])


def locations_in_source_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the target location table to the source schema and column order for comparison."""
    source, target = (
        read_table(spark, data_dir, n) for n in (LOCATIONS.source, LOCATIONS.target)
    )
    return cast_to_schema(target, source.schema)


def locations_after_full_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target locations after upserting the full source, ignoring site and watermark."""
    source, target = (
        read_table(spark, data_dir, n) for n in (LOCATIONS.source, LOCATIONS.target)
    )
    return upsert(target, source, [LOCATIONS.key], LOCATIONS.change_time)


def history_after_unscoped_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target history plus new source rows at or after the watermark, for all objects."""
    store = open_folder_store(spark, data_dir)
    source, target = (
        store.table(name).read() for name in (HISTORY.source, HISTORY.target)
    )
    watermark = ControlTable(store).mark(HISTORY.name)
    return incremental_append(
        target, source, HISTORY.change_time, watermark, inclusive=True
    )


def pending_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pending changes for each load by site and action."""
    changes = preview_pending_changes(spark, data_dir)
    return changes.groupBy("nome_tabela", "site", ACTION_COLUMN).agg(
        F.count("*").alias("row_count")
    )


def append_new_equipment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append new equipment to the target table by column position and return the table."""
    store = open_store(spark, data_dir, output_dir)
    changes, target = _read_changes_and_target(store, EQUIPMENT)
    table = store.table(EQUIPMENT.target)
    table.append(
        align_by_position(anti_join(changes, target, [EQUIPMENT.key]), target.schema)
    )
    return table.read()


def append_new_locations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append new locations to the target table by column name and return the table."""
    store = open_store(spark, data_dir, output_dir)
    changes, target = _read_changes_and_target(store, LOCATIONS)
    table = store.table(LOCATIONS.target)
    table.append(anti_join(changes, target, [LOCATIONS.key]))
    return table.read()


def stage_location_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the staging table with updates to existing locations and return it."""
    store = open_store(spark, data_dir, output_dir)
    changes, target = _read_changes_and_target(store, LOCATIONS)
    staging = store.table("location_staging")
    staging.replace(semi_join(changes, target, [LOCATIONS.key]))
    return staging.read()


def apply_equipment_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run an update-only merge into the target equipment table and return the table."""
    store = open_store(spark, data_dir, output_dir)
    changes, _ = _read_changes_and_target(store, EQUIPMENT)
    table = store.table(EQUIPMENT.target)
    table.merge([EQUIPMENT.key], updates=changes, inserts=changes.limit(0))
    return table.read()

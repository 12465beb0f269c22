"""Examples of extracting, filtering and cleaning source rows for a load."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from mendwork import schemas
from mendwork.functions.paths import at_sites
from mendwork.functions.times import time_literal
from mendwork.loads.control import (
    CONTROL_TABLE,
    ControlTable,
    with_audit_columns,
    get_latest_watermarks,
)
from mendwork.loads.definitions import (
    EQUIPMENT,
    HISTORY,
    LOCATIONS,
    TEXT,
    read_scoped_tasks,
)
from mendwork.loads.validation import MISSING_MARKERS, with_typed_attributes
from mendwork.operators.changes import changed_after
from mendwork.operators.columns import cast_to_schema, missing_to_null, nulls_to_blank
from mendwork.operators.joins import union_all
from mendwork.settings import SITES
from mendwork.sources.parquet import open_folder_store, open_store, read_table


def equipment_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all rows of the equipment source table through its store."""
    return open_folder_store(spark, data_dir).table(EQUIPMENT.source).read()


def equipment_after_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return equipment versions changed strictly after the load's watermark, across all sites."""
    store = open_folder_store(spark, data_dir)
    watermark = ControlTable(store).mark(EQUIPMENT.name)
    return changed_after(
        store.table(EQUIPMENT.source).read(), EQUIPMENT.change_time, watermark
    )


def history_from_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return status changes at or after the load's watermark, across all objects."""
    store = open_folder_store(spark, data_dir)
    history_df = store.table(HISTORY.source).read()
    watermark = ControlTable(store).mark(HISTORY.name)
    return changed_after(history_df, HISTORY.change_time, watermark, inclusive=True)


def locations_without_mark(
    spark: SparkSession, data_dir: str, sites: Sequence[str] = SITES
) -> DataFrame:
    """Return the initial location extract: all versions for the sites, including undated ones."""
    return LOCATIONS.extract(open_folder_store(spark, data_dir), None, sites)


def stored_equipment_keys(
    spark: SparkSession, data_dir: str, sites: Sequence[str] = SITES
) -> DataFrame:
    """Return the equipment codes and paths in the target table for the given sites."""
    target_table = open_folder_store(spark, data_dir).table(EQUIPMENT.target)
    return target_table.read_sites(EQUIPMENT.path, sites).select(
        EQUIPMENT.key, EQUIPMENT.path
    )


def locations_against_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's latest source change time alongside the load's watermark."""
    store = open_folder_store(spark, data_dir)
    return (
        store.table(LOCATIONS.source)
        .read()
        .groupBy(LOCATIONS.key)
        .agg(F.max(LOCATIONS.change_time).alias("newest_change"))
        .withColumn("mark", time_literal(ControlTable(store).mark(LOCATIONS.name)))
    )


def watermarks_against_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each target's latest change time and its watermark, which should not lag behind it."""
    latest_changes_df = union_all(
        read_table(spark, data_dir, load.target).agg(
            F.lit(load.name).alias("nome_tabela"),
            F.max(load.change_time).alias("newest_stored"),
        )
        for load in (EQUIPMENT, LOCATIONS, HISTORY)
    )
    watermarks_df = get_latest_watermarks(read_table(spark, data_dir, CONTROL_TABLE))
    return latest_changes_df.join(
        watermarks_df.select("nome_tabela", "mark"), "nome_tabela", "left"
    )


def control_after_text_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    user: str = "mendwork",
) -> DataFrame:
    """Load the pending text rows, advance the watermark and return the control table."""
    store = open_store(spark, data_dir, output_dir)
    control = ControlTable(store)
    load_result = TEXT.copy(store, store, control.mark(TEXT.name), SITES)
    control.advance({TEXT.name: load_result.newest_change}, user)
    return store.table(CONTROL_TABLE).read()


def locations_with_audit_columns(
    spark: SparkSession,
    data_dir: str,
    audit_time: datetime | None = None,
    user: str | None = None,
) -> DataFrame:
    """Return the location target with audit columns, defaulting to the current time and user."""
    return with_audit_columns(
        read_table(spark, data_dir, LOCATIONS.target), audit_time, user
    )


def notifications_at_sites(
    spark: SparkSession, data_dir: str, sites: Sequence[str] = SITES
) -> DataFrame:
    """Return notifications whose location path starts with a configured site."""
    return read_table(spark, data_dir, "notifications").filter(
        at_sites("local_instalacao", sites)
    )


def scoped_task_keys(
    spark: SparkSession, data_dir: str, sites: Sequence[str] = SITES
) -> DataFrame:
    """Return the key and site of every task row in scope for the history and text loads."""
    return read_scoped_tasks(open_folder_store(spark, data_dir), sites)


def scoped_history(
    spark: SparkSession, data_dir: str, sites: Sequence[str] = SITES
) -> DataFrame:
    """Extract the next history batch. Embedded spaces are stripped only from the task's key."""
    store = open_folder_store(spark, data_dir)
    return HISTORY.extract(store, ControlTable(store).mark(HISTORY.name), sites)


def scoped_text(
    spark: SparkSession, data_dir: str, sites: Sequence[str] = SITES
) -> DataFrame:
    """Extract the next text batch. Spaces are stripped from both join keys, for matching only."""
    store = open_folder_store(spark, data_dir)
    return TEXT.extract(store, ControlTable(store).mark(TEXT.name), sites)


def strictly_typed_equipment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the valid equipment rows to an explicit schema; malformed rows would fail the cast."""
    schema = schemas.build_schema(
        equi_cd_equipamento=schemas.TEXT,
        equi_an_construcao=schemas.LONG,
        equi_dt_inicio_operacao=DateType(),
    )
    valid_df = (
        with_typed_attributes(read_table(spark, data_dir, EQUIPMENT.source))
        .filter(F.col("bad_columns").isNull())
        .withColumns({name: F.trim(name) for name in schema.names[1:]})
    )
    return cast_to_schema(missing_to_null(valid_df, MISSING_MARKERS), schema)


def history_with_blanks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status history with null strings replaced by '', except in the inactive flag."""
    return nulls_to_blank(
        read_table(spark, data_dir, HISTORY.source), HISTORY.keep_null
    )


def equipment_with_normalized_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the equipment source with NaN and the string 'Null' converted to null."""
    return missing_to_null(read_table(spark, data_dir, EQUIPMENT.source), ["Null"])

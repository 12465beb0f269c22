"""Job entry points that run the loads against a data directory.

Updated tables and watermarks are written to `output_dir`, which may be the data directory itself,
and a later job with the same directories resumes from them. Without `output_dir`, a job is a dry
run on temporary storage.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mendwork import schemas
from mendwork.loads.control import ControlTable
from mendwork.loads.definitions import EQUIPMENT, HISTORY, LOADS, LOCATIONS, TEXT, Load
from mendwork.loads.runner import run_load, run_loads
from mendwork.operators.changes import upsert
from mendwork.operators.columns import (
    create_literal_df,
    missing_to_null,
    nulls_to_blank,
)
from mendwork.operators.joins import union_all
from mendwork.plans.history import status_milestones
from mendwork.plans.tasks import with_due_dates, reported_tasks, with_deadlines
from mendwork.settings import SITES
from mendwork.sources.extracts import read_extract
from mendwork.sources.parquet import open_folder_store, open_store
from mendwork.sources.tables import Store

_RUN_SUMMARY_SCHEMA = schemas.build_schema(
    nome_tabela=schemas.TEXT,
    old_mark=schemas.TIME,
    new_mark=schemas.TIME,
    rows_added=schemas.LONG,
    keys_updated=schemas.LONG,
)


def load_and_read(load: Load, store: Store, sites: Sequence[str] = SITES) -> DataFrame:
    """Run a load whose source and target share a store, and return the target table."""
    run_load(load, store, store, sites)
    return store.table(load.target).read()


def sync_equipment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sites: Sequence[str] = SITES,
) -> DataFrame:
    """Upsert the equipment versions changed since the last load into the target table."""
    return load_and_read(EQUIPMENT, open_store(spark, data_dir, output_dir), sites)


def sync_locations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sites: Sequence[str] = SITES,
) -> DataFrame:
    """Upsert changed locations, preserving the remarks that exist only in the target table."""
    return load_and_read(LOCATIONS, open_store(spark, data_dir, output_dir), sites)


def sync_status_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sites: Sequence[str] = SITES,
) -> DataFrame:
    """Append new status changes for in-scope tasks, skipping those already stored."""
    return load_and_read(HISTORY, open_store(spark, data_dir, output_dir), sites)


def sync_task_text(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sites: Sequence[str] = SITES,
) -> DataFrame:
    """Append new and edited long-text lines for in-scope tasks."""
    return load_and_read(TEXT, open_store(spark, data_dir, output_dir), sites)


def initial_location_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sites: Sequence[str] = SITES,
) -> DataFrame:
    """Create the location target table and its watermark in a store that has neither."""
    target = open_folder_store(spark, output_dir)
    run_load(LOCATIONS, open_folder_store(spark, data_dir), target, sites)
    return target.table(LOCATIONS.target).read()


def initial_history_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sites: Sequence[str] = SITES,
) -> DataFrame:
    """Create the history target table and its watermark in a store that has neither."""
    target = open_folder_store(spark, output_dir)
    run_load(HISTORY, open_folder_store(spark, data_dir), target, sites)
    return target.table(HISTORY.target).read()


def load_and_summarize(
    loads: Sequence[Load], source: Store, target: Store, sites: Sequence[str] = SITES
) -> DataFrame:
    """Run the loads and return each one's watermarks, change counts and target row count."""
    control = ControlTable(target)
    old_watermarks = control.marks()
    results = run_loads(loads, source, target, sites)
    new_watermarks = control.marks()
    rows = [
        (
            name,
            old_watermarks.get(name),
            new_watermarks.get(name),
            result.inserted,
            result.updated,
        )
        for name, result in results.items()
    ]
    return with_target_row_counts(
        create_literal_df(target.spark, rows, _RUN_SUMMARY_SCHEMA), loads, target
    )


def with_target_row_counts(
    summary_df: DataFrame, loads: Sequence[Load], target: Store
) -> DataFrame:
    """Add each load's current target row count as `target_rows`, joining on `nome_tabela`."""
    row_counts_df = union_all(
        target.table(load.target)
        .read()
        .agg(F.lit(load.name).alias("nome_tabela"), F.count("*").alias("target_rows"))
        for load in loads
    )
    return summary_df.join(row_counts_df, "nome_tabela")


def run_all_loads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sites: Sequence[str] = SITES,
    loads: Sequence[Load] = LOADS,
) -> DataFrame:
    """Run the given loads (all four by default) and return a summary row for each."""
    store = open_store(spark, data_dir, output_dir)
    return load_and_summarize(loads, store, store, sites)


def load_then_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sites: Sequence[str] = SITES,
) -> DataFrame:
    """Run the history load and return task deadlines from before and after the load."""
    store = open_store(spark, data_dir, output_dir)
    tasks_df = store.table("tasks").read()
    notifications_df = store.table("notifications").read()
    # A read is a snapshot of the writes committed so far, so the load below does not affect it.
    before_df = store.table(HISTORY.target).read()
    after_df = load_and_read(HISTORY, store, sites)
    old_deadlines_df = with_deadlines(
        reported_tasks(tasks_df, notifications_df, "codigo_code_medida"),
        status_milestones(before_df),
    ).select(
        "numero_objeto", "codigo_code_medida", F.col("due_at").alias("due_before_load")
    )
    return with_due_dates(
        old_deadlines_df, status_milestones(after_df), "due_before_load"
    )


def upsert_with_null_markers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    source: str = EQUIPMENT.source,
    target: str = EQUIPMENT.target,
    keys: Sequence[str] = (EQUIPMENT.key,),
    change_time: str = EQUIPMENT.change_time,
    markers: Sequence[str] = ("Null",),
) -> DataFrame:
    """Upsert a full source table into its target, treating source values in `markers` as null."""
    store = open_store(spark, data_dir, output_dir)
    table = store.table(target)
    cleaned_df = missing_to_null(store.table(source).read(), markers)
    table.replace(upsert(table.read(), cleaned_df, keys, change_time))
    return table.read()


def read_text_extract(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Read long-text extract files and normalize them to match the text target table."""
    return nulls_to_blank(read_extract(spark, extract_dir, TEXT.schema), TEXT.keep_null)

"""Previews of the next loads. These jobs never modify a target table or a watermark."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mendwork.functions.numbers import or_zero
from mendwork.functions.paths import site_code
from mendwork.functions.times import format_seconds, time_literal
from mendwork.loads.control import CONTROL_TABLE, ControlTable, get_latest_watermarks
from mendwork.loads.definitions import EQUIPMENT, HISTORY, LOADS, LOCATIONS, TEXT
from mendwork.operators.changes import (
    ACTION_COLUMN,
    INSERT,
    REJECTED,
    UPDATE,
    classify_changes,
)
from mendwork.operators.columns import project
from mendwork.operators.joins import union_all
from mendwork.settings import SITES
from mendwork.sources.parquet import open_folder_store, open_store

EQUIPMENT_STAGING = "equipment_staging"


def equipment_change_set(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sites: Sequence[str] = SITES,
) -> DataFrame:
    """Classify each changed equipment row as an insert, update or reject, and stage the updates."""
    store = open_store(spark, data_dir, output_dir)
    extracted_df = EQUIPMENT.extract(
        store, ControlTable(store).mark(EQUIPMENT.name), sites
    )
    changes_df = classify_changes(
        extracted_df, store.table(EQUIPMENT.target).read(), [EQUIPMENT.key]
    )
    store.table(EQUIPMENT_STAGING).replace(
        changes_df.filter(F.col(ACTION_COLUMN) == UPDATE).drop(ACTION_COLUMN)
    )
    return changes_df


def preview_pending_changes(
    spark: SparkSession, data_dir: str, sites: Sequence[str] = SITES
) -> DataFrame:
    """Return `nome_tabela`, `site` and `change_action` for each row the next loads would extract."""
    store = open_folder_store(spark, data_dir)
    watermarks = ControlTable(store).marks()
    dfs = []
    for load in (EQUIPMENT, LOCATIONS):
        extracted_df = load.extract(store, watermarks.get(load.name), sites)
        changes_df = classify_changes(
            extracted_df, store.table(load.target).read(), [load.key]
        )
        site = site_code(load.path)
        dfs.append(
            project(
                changes_df,
                nome_tabela=F.lit(load.name),
                site=site,
                **{ACTION_COLUMN: ACTION_COLUMN}
            )
        )
    for load in (HISTORY, TEXT):
        extracted_df = load.extract(store, watermarks.get(load.name), sites)
        action = {ACTION_COLUMN: F.lit(INSERT)}
        dfs.append(
            project(extracted_df, nome_tabela=F.lit(load.name), site="site", **action)
        )
    return union_all(dfs)


def load_counts_by_site(
    spark: SparkSession, data_dir: str, sites: Sequence[str] = SITES
) -> DataFrame:
    """Count the rows the next run would extract, insert, update or reject, by load and site."""
    action = F.col(ACTION_COLUMN)
    return (
        preview_pending_changes(spark, data_dir, sites)
        .groupBy("nome_tabela", "site")
        .agg(
            F.count("*").alias("extracted"),
            F.count_if(action == INSERT).alias("to_insert"),
            F.count_if(action == UPDATE).alias("to_update"),
            F.count_if(action == REJECTED).alias("rejected"),
        )
    )


def load_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each load's watermark, latest source change and pending row count across all sites.

    Rows with a null change timestamp are counted separately, since incremental runs skip them.
    """
    store = open_folder_store(spark, data_dir)
    watermarks = ControlTable(store).marks()
    source_stats = []
    for load in LOADS:
        changed_at = F.col(load.change_time)
        watermark = time_literal(watermarks.get(load.name))
        is_pending = F.coalesce(changed_at > watermark, changed_at.isNotNull())
        source_stats.append(
            store.table(load.source)
            .read()
            .agg(
                F.lit(load.name).alias("nome_tabela"),
                F.max(changed_at).alias("newest_change"),
                format_seconds(F.max(changed_at)).alias("newest_change_text"),
                F.count_if(is_pending).alias("rows_after_mark"),
                F.count_if(changed_at == watermark).alias("rows_at_mark"),
                F.count_if(changed_at.isNull()).alias("rows_without_time"),
            )
        )
    control_df = get_latest_watermarks(store.table(CONTROL_TABLE).read())
    return control_df.join(union_all(source_stats), "nome_tabela", "right").withColumn(
        "control_rows", or_zero("control_rows")
    )

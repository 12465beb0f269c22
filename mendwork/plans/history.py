"""Transformations of the status history, the log of statuses being set and cleared."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from mendwork.functions.text import ascii_upper, is_blank, is_non_blank, null_to_empty
from mendwork.functions.times import time_literal
from mendwork.operators.columns import columns_of_type, project
from mendwork.operators.joins import union_all

# Milestone columns and their status codes: approved, accepted, eliminated and cancelled.
MILESTONES = {"ph": "PH", "msuc": "MSUC", "elim": "ELIM", "canc": "CANC"}

# Sentinel value that a database stores when '' is written to a timestamp column.
BLANK_TIME = datetime(1900, 1, 1)


def status_changes(history: DataFrame) -> DataFrame:
    """Return complete rows as `object_key`, `code`, `changed_at` and `sets`, keeping duplicates."""
    return project(
        history.filter(
            F.col("hiso_cd_objeto").isNotNull()
            & F.col("hiso_tx_breve_status").isNotNull()
            & F.col("hiso_dt_modificacao_status").isNotNull()
        ),
        object_key=F.rtrim("hiso_cd_objeto"),
        code=F.rtrim("hiso_tx_breve_status"),
        changed_at="hiso_dt_modificacao_status",
        sets=is_blank("hiso_in_status_inativo"),
    )


def active_statuses(
    history: DataFrame,
    codes: Sequence[str],
    blank_is_active: bool = False,
    ignore_case: bool = False,
) -> DataFrame:
    """Return rows that set one of `codes`, as `object_key`, `code` and `changed_at`.

    A row sets its code if its inactive flag is null. `blank_is_active` also accepts a blank
    flag, which is how earlier loads wrote null.
    """
    inactive_flag = F.col("hiso_in_status_inativo")
    code = F.rtrim("hiso_tx_breve_status")
    return project(
        history.filter(F.col("hiso_cd_objeto").isNotNull()).filter(
            is_blank(inactive_flag) if blank_is_active else inactive_flag.isNull()
        ),
        object_key=F.rtrim("hiso_cd_objeto"),
        code=ascii_upper(code) if ignore_case else code,
        changed_at="hiso_dt_modificacao_status",
    ).filter(F.col("code").isin(*codes))


def status_milestones(
    history: DataFrame, blank_is_active: bool = False, ignore_case: bool = False
) -> DataFrame:
    """Return the latest time each milestone was set per `object_key`, even if later cleared.

    Supports both batch and streaming DataFrames.
    """
    milestone_aggs = [
        F.max(F.when(F.col("code") == code, F.col("changed_at"))).alias(name)
        for name, code in MILESTONES.items()
    ]
    active = active_statuses(
        history, list(MILESTONES.values()), blank_is_active, ignore_case
    )
    return active.groupBy("object_key").agg(*milestone_aggs)


def with_change_key(history: DataFrame) -> DataFrame:
    """Add `object_key` and `change`, a deduplication key that is stable across redeliveries."""
    object_key = F.rtrim("hiso_cd_objeto")
    change_key = F.struct(
        object_key.alias("object_key"),
        null_to_empty("hiso_cd_status_objeto").alias("status_id"),
        "hiso_qn_modificacao_status",
    )
    return history.withColumns({"object_key": object_key, "change": change_key})


def change_coverage(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return each distinct source `change` with `first_arrival` and target row count (`copies`)."""
    keys = ["object_key", "change"]
    source_changes = with_change_key(source).select(*keys, "hiso_df_atualizacao_ods")
    target_changes = with_change_key(target).select(*keys, F.lit(True).alias("stored"))
    return (
        union_all([source_changes, target_changes])
        .groupBy(*keys)
        .agg(
            F.min("hiso_df_atualizacao_ods").alias("first_arrival"),
            F.count("stored").alias("copies"),
            F.some(F.isnull("stored")).alias("sent"),
        )
        .filter("sent")
        .drop("sent")
    )


def restore_nulls(history: DataFrame) -> DataFrame:
    """Convert the blank flags and sentinel timestamps written by earlier loads back to null."""
    inactive_flag = F.col("hiso_in_status_inativo")
    timestamp_columns = columns_of_type(history, TimestampNTZType)
    return history.withColumns(
        {
            "hiso_in_status_inativo": F.when(
                is_non_blank(inactive_flag), inactive_flag
            ),
            **{
                name: F.nullif(name, time_literal(BLANK_TIME))
                for name in timestamp_columns
            },
        }
    )

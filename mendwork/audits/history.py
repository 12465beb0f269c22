"""Latency and completeness audits for the status history."""

from collections.abc import Collection
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mendwork.functions.numbers import or_zero
from mendwork.functions.times import SECONDS_PER_HOUR, day_of, elapsed_seconds
from mendwork.operators.columns import project
from mendwork.operators.hot_keys import apply_with_hot_key_isolation
from mendwork.operators.ordered import with_previous
from mendwork.sources.parquet import read_table

_NUMBERS_PER_SLICE = 65_536


def history_arrival_delay(
    spark: SparkSession, data_dir: str, late_after: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Summarize how long status changes took to reach the source store, by arrival day."""
    event_time = F.col("hiso_dt_modificacao_status")
    arrival_time = F.col("hiso_df_atualizacao_ods")
    delay = elapsed_seconds(event_time, arrival_time)
    mean_delay = F.sum(delay).cast("double") / F.count("*")
    return (
        read_table(spark, data_dir, "status_history")
        .filter(event_time.isNotNull() & arrival_time.isNotNull())
        .groupBy(day_of(arrival_time).alias("arrival_day"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(arrival_time - event_time > late_after).alias("late_rows"),
            (mean_delay / SECONDS_PER_HOUR).alias("mean_delay_hours"),
            (F.max(delay).cast("double") / SECONDS_PER_HOUR).alias("max_delay_hours"),
        )
    )


def history_sequence_gaps(
    spark: SparkSession, data_dir: str, hot_objects: Collection[str] | None = None
) -> DataFrame:
    """Find ranges of missing change sequence numbers, which start at 1 per object and status."""
    sequence_df = project(
        read_table(spark, data_dir, "status_history"),
        object_key=F.rtrim("hiso_cd_objeto"),
        status_id="hiso_cd_status_objeto",
        number="hiso_qn_modificacao_status",
    )
    valid_df = sequence_df.dropna().filter(F.col("number") >= 1)
    return apply_with_hot_key_isolation(valid_df, ["object_key"], _gaps, hot_objects)


def _gaps(numbers: DataFrame, sliced: bool) -> DataFrame:
    keys = ["object_key", "status_id"]
    seq_num = F.col("number")
    slice_id = F.floor(seq_num / _NUMBERS_PER_SLICE)
    expected = or_zero("previous.number") + 1
    return (
        with_previous(numbers.distinct(), keys, ["number"], sliced, slice_by=slice_id)
        .filter(expected < seq_num)
        .select(
            *keys, expected.alias("first_missing"), (seq_num - 1).alias("last_missing")
        )
    )

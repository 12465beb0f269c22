"""Work-order progress and work centre load reports."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mendwork.functions.numbers import is_positive_finite, nan_to_null, or_zero
from mendwork.functions.text import concat_lenient
from mendwork.functions.times import (
    add_days,
    calendar_days,
    day_of,
    elapsed_hours,
    month_of,
    time_literal,
)
from mendwork.operators.ordered import running_aggregate
from mendwork.plans.orders import latest_orders, distinct_operations
from mendwork.plans.views import work_order_report
from mendwork.rules import orders as rules
from mendwork.rules.status import status_matches
from mendwork.settings import AS_OF, CALENDAR_START
from mendwork.sources.parquet import read_table


def order_stage_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count work-order rows by site and stage."""
    return (
        work_order_report(read_table(spark, data_dir, "work_orders"))
        .groupBy("cod_plat", "sit_ordem")
        .agg(F.count("*").alias("order_rows"))
    )


def order_work_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate operations into planned and actual hours, duration and time span per order."""
    planned = F.sum(nan_to_null("trabalho"))
    actual = F.sum(nan_to_null("trabalho_real"))
    totals = (
        distinct_operations(read_table(spark, data_dir, "order_operations"))
        .groupBy("ordem")
        .agg(
            F.count("*").alias("operation_count"),
            planned.alias("planned_hours"),
            actual.alias("actual_hours"),
            F.sum(rules.operation_hours()).alias("duration_hours"),
            F.when(planned > 0, or_zero(actual) / planned).alias("overrun_ratio"),
            F.min("data_inicio").alias("first_start"),
            F.max("data_fim").alias("last_end"),
        )
    )
    order_ids = (
        read_table(spark, data_dir, "work_orders").select("ordem").dropna().distinct()
    )
    zero_fill_columns = (
        "operation_count",
        "planned_hours",
        "actual_hours",
        "duration_hours",
    )
    return order_ids.join(totals, "ordem", "left").withColumns(
        {name: or_zero(name) for name in zero_fill_columns}
    )


def order_schedule_adherence(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Count on-time, late and unfinished orders per work centre and planned finish month."""
    statuses = concat_lenient(*rules.STATUS_COLUMNS, separator=" ")
    delay_days = calendar_days("data_base_fim", "data_fim_real")
    return (
        latest_orders(read_table(spark, data_dir, "work_orders"))
        .filter(F.col("data_base_fim") < time_literal(as_of))
        .filter(status_matches(statuses, none_of=rules.WITHDRAWN.any_of))
        .groupBy("ct_responsavel", month_of("data_base_fim").alias("planned_month"))
        .agg(
            F.count_if(delay_days <= 0).alias("on_time"),
            F.count_if(delay_days > 0).alias("late"),
            F.count_if(delay_days.isNull()).alias("unfinished"),
            F.avg(F.when(delay_days > 0, delay_days)).alias("mean_days_late"),
        )
    )


def work_centre_daily_load(
    spark: SparkSession,
    data_dir: str,
    start: date = CALENDAR_START,
    as_of: date = AS_OF,
) -> DataFrame:
    """Compute daily planned hours per work centre, prorating each operation over its duration."""
    start_ts = F.col("data_inicio")
    end_ts = F.col("data_fim")
    inclusive_end = F.greatest(start_ts, end_ts - timedelta(microseconds=1))
    # Clamp to the date range before exploding so a far-future end date generates no extra rows.
    first_day = F.greatest(day_of(start_ts), F.lit(start))
    last_day = F.least(day_of(inclusive_end), F.lit(as_of - timedelta(days=1)))

    day_start = F.col("work_day").cast("timestamp_ntz")
    next_day_start = add_days(day_start, 1)
    overlap_hours = elapsed_hours(
        F.greatest(start_ts, day_start), F.least(end_ts, next_day_start)
    )
    share = F.when(
        end_ts > start_ts, overlap_hours / elapsed_hours(start_ts, end_ts)
    ).otherwise(1.0)
    return (
        read_table(spark, data_dir, "order_operations")
        .filter(
            F.col("ct").isNotNull()
            & is_positive_finite("trabalho")
            & (end_ts >= start_ts)
        )
        .filter(first_day <= last_day)
        .distinct()
        .withColumn("work_day", F.explode(F.sequence(first_day, last_day)))
        .groupBy("ct", "work_day")
        .agg(
            F.count("*").alias("operation_count"),
            F.sum(F.col("trabalho") * share).alias("planned_hours"),
        )
    )


def work_centre_peak_crew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each work centre's peak concurrent crew size and when it first occurs."""
    start_ts = F.col("data_inicio")
    end_ts = F.col("data_fim")
    crew = F.col("executantes")
    start_end_events = F.stack(
        F.lit(2), start_ts, crew, F.lit(1), end_ts, -crew, F.lit(-1)
    )
    crew_deltas = (
        read_table(spark, data_dir, "order_operations")
        .filter(F.col("ct").isNotNull() & (crew > 0) & (end_ts > start_ts))
        .distinct()
        .select(
            "ct", start_end_events.alias("peak_at", "peak_crew", "operations_at_peak")
        )
    )
    peak_sort_key = F.struct(
        -F.col("peak_crew"), "peak_at", "peak_crew", "operations_at_peak"
    )
    return (
        running_aggregate(crew_deltas, ["ct"], "peak_at", F.sum)
        .groupBy("ct")
        .agg(F.min(peak_sort_key).alias("peak"))
        .select("ct", "peak.peak_crew", "peak.peak_at", "peak.operations_at_peak")
    )

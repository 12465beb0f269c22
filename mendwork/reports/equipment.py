"""Equipment location history and reliability reports."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mendwork.functions.numbers import nan_to_null, or_zero
from mendwork.functions.paths import site_code
from mendwork.functions.text import is_non_blank
from mendwork.functions.times import day_of, elapsed_days
from mendwork.operators.columns import project
from mendwork.operators.joins import lookup_join
from mendwork.operators.ordered import (
    as_of_join,
    collapse_runs,
    top_per_key,
    with_previous,
)
from mendwork.plans.orders import distinct_operations
from mendwork.rules.notifications import is_breakdown
from mendwork.sources.parquet import read_table
from mendwork.sources.scratch import materialize


def equipment_location_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the equipment location history that the loads overwrite, as validity periods."""
    key_col = "equi_cd_equipamento"
    time_col = "equi_df_atualizacao_ods"
    path_col = "loin_nm_local_instalacao"
    versions = (
        read_table(spark, data_dir, "equipment_source")
        .filter(F.col(key_col).isNotNull() & F.col(time_col).isNotNull())
        .groupBy(key_col, time_col)
        .agg(F.max(path_col).alias(path_col))
    )
    site_changed = site_code(path_col) != site_code("previous_value")
    return collapse_runs(versions, [key_col], time_col, path_col).select(
        key_col,
        F.col("run_start").alias("valid_from"),
        F.col("run_end").alias("valid_to"),
        path_col,
        F.coalesce(site_changed, F.lit(False)).alias("site_changed"),
    )


def notification_equipment_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each notification's equipment location and criticality as of its creation time."""
    notifications = read_table(spark, data_dir, "notifications").select(
        "nota", "equipamento", "data_criacao", "local_instalacao"
    )
    versions = project(
        read_table(spark, data_dir, "equipment_source"),
        equipamento="equi_cd_equipamento",
        version_time="equi_df_atualizacao_ods",
        equipment_path="loin_nm_local_instalacao",
        criticality="equi_in_criticidade",
    )
    matched = as_of_join(
        notifications, versions, ["equipamento"], "data_criacao", "version_time"
    )
    return matched.select(
        "nota",
        "version_time",
        "equipment_path",
        "criticality",
        (F.col("equipment_path") == F.col("local_instalacao")).alias("same_location"),
    )


def equipment_failure_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and minimum time between failures. Same-day breakdowns count as one."""
    failures = project(
        read_table(spark, data_dir, "notifications").filter(is_breakdown()),
        equipamento="equipamento",
        day=day_of("data_criacao"),
    ).distinct()
    # Each window partition holds at most one row per calendar day.
    previous_day = F.lag("day").over(Window.partitionBy("equipamento").orderBy("day"))
    return (
        failures.withColumn("gap", F.datediff("day", previous_day))
        .groupBy("equipamento")
        .agg(
            F.count("*").alias("failures"),
            F.max("day").alias("last_failure"),
            F.avg("gap").alias("mean_gap_days"),
            F.min("gap").alias("shortest_gap_days"),
        )
    )


def worst_equipment_by_site(
    spark: SparkSession, data_dir: str, top: int = 10
) -> DataFrame:
    """Return the equipment with the most breakdowns at each site, with total repair hours."""
    keys = ["cod_plat", "equipamento"]
    by_order = (
        read_table(spark, data_dir, "notifications")
        .filter(is_breakdown() & F.col("local_instalacao").isNotNull())
        .groupBy(
            site_code("local_instalacao").alias("cod_plat"), "equipamento", "ordem"
        )
        .count()
    )
    by_equipment = by_order.groupBy(*keys).agg(F.sum("count").alias("breakdowns"))
    top_equipment = top_per_key(
        by_equipment, ["cod_plat"], [F.desc("breakdowns"), "equipamento"], top
    )
    site_totals = by_order.groupBy("cod_plat").agg(
        F.sum("count").alias("site_breakdowns")
    )
    ranked = top_equipment.join(site_totals, "cod_plat")
    # Materialize these few orders so Spark knows their size and can avoid shuffling all operations.
    repair_orders = materialize(lookup_join(by_order, ranked, keys, "inner"))
    order_hours = (
        distinct_operations(
            read_table(spark, data_dir, "order_operations"), of_orders=repair_orders
        )
        .groupBy("ordem")
        .agg(F.sum(nan_to_null("trabalho_real")).alias("hours"))
    )
    return (
        repair_orders.join(order_hours, "ordem", "left")
        .groupBy(
            "cod_plat", F.col("rank").alias("site_rank"), "equipamento", "breakdowns"
        )
        .agg(
            or_zero(F.sum("hours")).alias("actual_hours"),
            (F.col("breakdowns") / F.max("site_breakdowns")).alias("site_share"),
        )
    )


def breakdowns_after_repair(
    spark: SparkSession, data_dir: str, within: timedelta = timedelta(days=30)
) -> DataFrame:
    """Find breakdowns soon after the same equipment was repaired under another notification."""
    notifications = read_table(spark, data_dir, "notifications")
    breakdowns = notifications.filter(is_breakdown()).select(
        "nota",
        "equipamento",
        "data_criacao",
        (F.col("data_criacao") - timedelta(microseconds=1)).alias("just_before"),
    )
    repairs = _repairs(notifications, read_table(spark, data_dir, "work_orders"))
    # A breakdown matches itself if its order ended before it was created; use the fallback repair.
    is_self_match = F.col("repair_nota") == F.col("nota")
    repair_columns = {
        name: F.when(is_self_match, F.col("previous")[name]).otherwise(F.col(name))
        for name in ("repair_nota", "repaired_at")
    }
    return (
        as_of_join(breakdowns, repairs, ["equipamento"], "just_before", "repaired_at")
        .withColumns(repair_columns)
        .filter(F.col("repaired_at") >= F.col("data_criacao") - within)
        .select(
            "nota",
            "equipamento",
            *repair_columns,
            elapsed_days("repaired_at", "data_criacao").alias("days_since_repair"),
        )
    )


def _repairs(notifications: DataFrame, work_orders: DataFrame) -> DataFrame:
    """Return the lowest `repair_nota` per equipment and `repaired_at`.

    `previous` holds the fallback: the next-lowest at that time, or else the preceding repair.
    """
    finished_orders = (
        work_orders.filter(F.col("data_fim_real").isNotNull())
        .groupBy("ordem")
        .agg(F.max("data_fim_real").alias("repaired_at"))
    )
    with_order = notifications.filter(
        is_non_blank("ordem") & is_non_blank("equipamento")
    )
    repairs = lookup_join(with_order, finished_orders, ["ordem"], "inner").select(
        "equipamento", "repaired_at", F.col("nota").alias("repair_nota")
    )
    candidates = (
        top_per_key(repairs, ["equipamento", "repaired_at"], ["repair_nota"], 2)
        .withColumn("is_best", F.col("rank") == 1)
        .drop("rank")
    )
    return (
        with_previous(candidates, ["equipamento"], ["repaired_at", "is_best"])
        .filter("is_best")
        .drop("is_best")
    )

"""Examples showing how individual column expressions handle nulls, blanks and edge cases."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mendwork.functions.logic import first_match, flag
from mendwork.functions.paths import site_code, system_code
from mendwork.functions.text import (
    concat_lenient,
    concat_strict,
    is_blank,
    is_non_blank,
    strip_spaces,
)
from mendwork.functions.times import add_days, calendar_days, format_seconds
from mendwork.rules import notifications, tasks
from mendwork.rules.status import status_matches
from mendwork.sources.parquet import read_table


def task_rule_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each task row's system and user status, returning null if either is null."""
    status = concat_strict(*tasks.STATUS_COLUMNS, separator=" ").alias("status")
    return read_table(spark, data_dir, "tasks").select("numero_objeto", status)


def task_display_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each task row's system and user status, treating null as empty."""
    status = concat_lenient(*tasks.STATUS_COLUMNS, separator=" ").alias("status")
    return read_table(spark, data_dir, "tasks").select("numero_objeto", status)


def trimmed_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim leading and trailing spaces from text lines, preserving tabs and non-breaking spaces."""
    line = F.trim("telo_tx_linha").alias("line")
    return read_table(spark, data_dir, "task_text").select(
        "telo_cd_objeto", "telo_qn_linha", line
    )


def normalized_task_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each task row's normalized join key, as used by the loads."""
    key = strip_spaces("numero_objeto").alias("object_key")
    return read_table(spark, data_dir, "tasks").select("numero_objeto", key)


def approval_code_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 1-based position of the first PH in each task's user status, or 0 if absent."""
    position = F.instr("texto_status_usuario", "PH").alias("approval_position")
    return read_table(spark, data_dir, "tasks").select("numero_objeto", position)


def notification_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each notification's location path and site code."""
    site = site_code("local_instalacao").alias("cod_plat")
    return read_table(spark, data_dir, "notifications").select(
        "nota", "local_instalacao", site
    )


def notification_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each notification's location path and system code."""
    system = system_code("local_instalacao").alias("cod_sist")
    return read_table(spark, data_dir, "notifications").select(
        "nota", "local_instalacao", system
    )


def task_review_times(spark: SparkSession, data_dir: str, days: int = 90) -> DataFrame:
    """Compute each task's review time by adding `days` to its creation time."""
    review_at = add_days("data_criacao", days).alias("review_at")
    return read_table(spark, data_dir, "tasks").select("numero_objeto", review_at)


def order_progress_by_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each order's progress from its dates; comparisons with a null date never match."""
    actual_end = F.col("data_fim_real")
    planned_end = F.col("data_base_fim")
    cases = [
        (actual_end >= add_days(planned_end, 1), "finished late"),
        (actual_end.isNotNull(), "finished"),
        (F.col("data_inicio_real").isNotNull(), "started"),
    ]
    progress = first_match(cases, "waiting").alias("progress")
    return read_table(spark, data_dir, "work_orders").select("ordem", progress)


def breakdown_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each notification with 1 if it is a breakdown, or 0 if it is not or this is unknown."""
    breakdown = flag(notifications.is_breakdown()).alias("breakdown")
    return read_table(spark, data_dir, "notifications").select("nota", breakdown)


def order_closing_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's technical closing time, falling back to its commercial closing time."""
    closed_at = F.coalesce("data_ente", "data_ence").alias("closed_at")
    return read_table(spark, data_dir, "work_orders").select("ordem", closed_at)


def change_times_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each equipment version's change time as a string with second precision."""
    changed_at = format_seconds("equi_df_atualizacao_ods").alias("changed_at")
    return read_table(spark, data_dir, "equipment_source").select(
        "equi_cd_equipamento", changed_at
    )


def task_order_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the null, blank and non-blank checks on each task's order number."""
    order_number = F.col("numero_ordem_manuntecao")
    return read_table(spark, data_dir, "tasks").select(
        "numero_objeto",
        order_number.isNull().alias("is_null"),
        is_blank(order_number).alias("is_blank"),
        is_non_blank(order_number).alias("is_filled"),
    )


def urgent_untriaged_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag notifications that are in progress, urgent and untriaged; null if the status is null."""
    status = notifications.notification_status().text
    matches = status_matches(
        status, all_of=["MSPR"], any_of=["IMED", "PRIA"], none_of=["TRIA"]
    )
    return read_table(spark, data_dir, "notifications").select(
        "nota", matches.alias("is_match")
    )


def top_priority_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each task's priority code contains A; a null code makes both flags null."""
    is_top_priority = F.col("codigo_code_medida").like("%A%")
    return read_table(spark, data_dir, "tasks").select(
        "numero_objeto",
        is_top_priority.alias("is_top_priority"),
        (~is_top_priority).alias("can_wait"),
    )


def days_to_closing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each notification's closing time and the calendar days from creation to closing."""
    return (
        read_table(spark, data_dir, "notifications")
        .withColumn("closed_at", notifications.notification_closed_at())
        .select(
            "nota",
            "closed_at",
            calendar_days("data_criacao", "closed_at").alias("days_open"),
        )
    )

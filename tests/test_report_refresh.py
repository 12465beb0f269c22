"""Tests for the incremental refresh of the materialized task report."""

import pytest
from pyspark.sql import functions as F

from mendwork.cli import main
from mendwork.reports.refresh import REPORT_TABLE, refresh_task_report
from mendwork.reports.views import view_tasks
from mendwork.sources.parquet import open_folder_store
from tests.support import day, collect_sorted, write_tables

OLD, CUTOFF = day(1), day(10)


def make_notification(notification_id, updated_at):
    return {
        "nota": notification_id,
        "tipo_nota": "ZR",
        "data_hora_atualizacao_ods": updated_at,
    }


def make_task(notification_id, key, updated_at):
    return {
        "numero_nota": notification_id,
        "numero_objeto": key,
        "data_hora_atualizacao_ods": updated_at,
    }


def make_text_line(key, text, updated_at):
    return {
        "telo_cd_objeto": key,
        "telo_tx_linha": text,
        "telo_df_atualizacao_ods": updated_at,
    }


@pytest.fixture
def data(tmp_path):
    return write_tables(
        tmp_path,
        notifications=[
            make_notification("new", CUTOFF),
            make_notification("undated", None),
            *(
                make_notification(notification_id, OLD)
                for notification_id in ("task", "text", "history", "spaced")
            ),
        ],
        tasks=[
            make_task("new", "T0", OLD),
            make_task("task", "T1", CUTOFF),
            make_task("text", "T2 ", OLD),
            make_task("history", "T3", None),
            make_task("spaced", "T 4", OLD),
        ],
        task_text=[
            make_text_line("T2", "one", OLD),
            make_text_line("T2", "two", day(11)),
            make_text_line("T4", "lost", day(11)),
        ],
        status_history=[
            {
                "hiso_cd_objeto": "T3  ",
                "hiso_tx_breve_status": "PH",
                "hiso_dt_modificacao_status": OLD,
                "hiso_df_atualizacao_ods": day(12),
            }
        ],
    )


def test_change_in_any_source_table_refreshes_affected_notification(spark, data):
    report_df = refresh_task_report(spark, data, data, CUTOFF)
    assert collect_sorted(report_df, "nota_zr", "refresh_action") == [
        ("history", "update"),
        ("new", "insert"),
        ("spaced", "keep"),
        ("task", "update"),
        *[("text", "update")] * 2,
        ("undated", "keep"),
    ]
    assert collect_sorted(report_df.drop("refresh_action")) == collect_sorted(
        view_tasks(spark, data)
    )
    assert collect_sorted(
        refresh_task_report(spark, data, data, CUTOFF)
    ) == collect_sorted(report_df)


def test_refresh_preserves_unchanged_rows_and_deletes_notification_on_type_change(
    spark, data
):
    store = open_folder_store(spark, data)
    report_table = store.table(REPORT_TABLE)
    notifications_table = store.table("notifications")
    report_table.replace(
        view_tasks(spark, data).withColumn("descricao", F.lit("as stored"))
    )
    updates_df = (
        notifications_table.read()
        .filter("nota = 'text'")
        .withColumns(
            {
                "tipo_nota": F.lit("Z1"),
                "data_hora_atualizacao_ods": F.expr("TIMESTAMP_NTZ '2024-02'"),
            }
        )
    )
    notifications_table.merge(["nota"], updates_df, updates_df.limit(0))

    main(
        [
            "run",
            "refresh_task_report",
            "--data",
            data,
            "--store",
            data,
            "--cutoff",
            "2024-02-01",
        ]
    )
    assert collect_sorted(
        report_table.read(), "nota_zr", "descricao", "refresh_action"
    ) == [
        (notification_id, "as stored", "keep")
        for notification_id in ("history", "new", "spaced", "task", "undated")
    ]

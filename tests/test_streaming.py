"""Streaming tests covering late data, duplicate rows, restarts and replay of the last batch."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from mendwork.sources.parquet import open_folder_store, read_table
from mendwork.streaming.activity import (
    DailyStatusCountStream,
    OrderStartStream,
    StatusBurstStream,
)
from mendwork.streaming.base import LatestByKeyTable
from mendwork.streaming.loads import (
    EquipmentStream,
    HistoryStream,
    LocationStream,
    TextStream,
)
from mendwork.streaming.milestones import DeadlineAlertStream, MilestoneStream
from tests.support import (
    day,
    make_df,
    collect_sorted,
    session_settings,
    table,
    write_rows,
    write_tables,
)


@pytest.fixture
def store(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        notifications=[
            {"nota": "N", "tipo_nota": "ZR", "local_instalacao": "900000.1"}
        ],
        tasks=[
            {"numero_nota": "N", "numero_objeto": key, "codigo_code_medida": "B"}
            for key in ("T1", "T2", "T3")
        ],
        location_target=[
            {
                "loin_nm_local_instalacao": "900000.1",
                "loin_df_atualizacao_ods": day(5),
                "observacao_local": "remark",
            }
        ],
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield open_folder_store(spark, folder)


def run_with_replay(job_type, store, *batches):
    """Run a new job for each batch, then delete the last commit and rerun to force a replay."""
    landing_dir = Path(store.output_dir, "landing")
    for batch_id, batch in enumerate(batches):
        rows_by_table = (
            batch if isinstance(batch, dict) else {job_type.inputs[0]: batch}
        )
        for name, rows in rows_by_table.items():
            write_rows(landing_dir / name / f"{batch_id}.parquet", name, rows)
        job_type(store).follow(str(landing_dir)).awaitTermination()

    last_batch_id = len(batches) - 1
    commits_dir = Path(store.output_dir, f"{job_type.name}.checkpoint", "commits")
    for filename in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / filename).unlink()
    job = job_type(store)
    replay_query = job.follow(str(landing_dir))
    replay_query.awaitTermination()
    assert [progress.batchId for progress in replay_query.recentProgress] == [
        last_batch_id
    ]
    return job


def make_status_change(key, code, changed_at, inactive=None):
    return {
        "hiso_cd_objeto": key,
        "hiso_tx_breve_status": code,
        "hiso_dt_modificacao_status": changed_at,
        "hiso_in_status_inativo": inactive,
    }


def test_older_equipment_version_does_not_overwrite_newer(store):
    def make_equipment(code, updated_at, location="900000.1"):
        columns = (
            "equi_cd_equipamento",
            "equi_df_atualizacao_ods",
            "loin_nm_local_instalacao",
        )
        return dict(zip(columns, (code, updated_at, location)))

    job = run_with_replay(
        EquipmentStream,
        store,
        [
            make_equipment("a", day(5)),
            make_equipment("b", None),
            make_equipment("b", day(3), "elsewhere"),
        ],
        [
            make_equipment("a", day(1)),
            make_equipment("b", day(2)),
            make_equipment(None, day(1)),
        ],
    )
    stored_rows = collect_sorted(
        job.result(), "equi_cd_equipamento", "equi_df_atualizacao_ods"
    )
    assert (stored_rows, job.rejected_rows) == ([("a", day(5)), ("b", day(2))], {1: 1})


def test_location_upsert_preserves_remarks(store):
    def make_location(updated_at):
        return {
            "loin_nm_local_instalacao": "900000.1",
            "loin_df_atualizacao_ods": updated_at,
        }

    job = run_with_replay(
        LocationStream, store, [make_location(day(7)), make_location(day(1))]
    )
    stored_rows = collect_sorted(
        job.result(), "loin_df_atualizacao_ods", "observacao_local"
    )
    assert stored_rows == [(day(7), "remark")]


def test_batches_write_incrementally_until_compaction(spark, store, tmp_path):
    def make_location(location_id, updated_at):
        return {
            "loin_nm_local_instalacao": f"900000.{location_id}",
            "loin_df_atualizacao_ods": updated_at,
        }

    target = "location_target"
    write_rows(
        tmp_path / f"{target}.parquet",
        target,
        [make_location(n, day(1)) for n in range(100)],
    )
    written_row_counts = []
    for batch_id in range(3):
        batch_path = tmp_path / "landing" / "location_source" / f"{batch_id}.parquet"
        write_rows(batch_path, "location_source", [make_location(batch_id, day(2))])
        LocationStream(store, compact_every=3).follow(
            str(tmp_path / "landing")
        ).awaitTermination()
        files = tmp_path.glob(f"{target}.writes/*/*.parquet")
        written_row_counts.append(
            sum(pq.read_metadata(file).num_rows for file in files)
        )
        timestamps = collect_sorted(
            read_table(spark, str(tmp_path), target), "loin_df_atualizacao_ods"
        )
        assert timestamps == [(day(1),)] * (99 - batch_id) + [(day(2),)] * (
            batch_id + 1
        )
    assert written_row_counts == [1, 2, 103]


def test_history_stream_appends_each_batch_exactly_once(store):
    row = make_status_change("T1 ", "PH", day(1))
    job = run_with_replay(
        HistoryStream, store, [row, make_status_change("unknown", "PH", day(1))], [row]
    )
    assert (
        collect_sorted(job.result(), "hiso_cd_objeto", "hiso_cd_transacao_sap")
        == [("T1 ", "")] * 2
    )


def test_text_stream_preserves_source_duplicates(spark, store):
    line = {"telo_cd_objeto": " T 1", "telo_qn_linha": 1}
    run_with_replay(
        TextStream, store, [line, line, {"telo_cd_objeto": "unknown"}], [line]
    )
    target_df = read_table(spark, store.output_dir, "text_target")
    assert (
        collect_sorted(target_df, "telo_cd_objeto", "telo_tx_linha")
        == [(" T 1", "")] * 3
    )


def test_running_stream_loads_subsequent_rows_for_new_task(spark, store, tmp_path):
    def ingest_batch(day_number):
        file_path = tmp_path / f"{day_number}.parquet"
        write_rows(
            file_path,
            "status_history",
            [make_status_change("T4", "PH", day(day_number))],
        )
        file_path.rename(input_dir / file_path.name)
        query.processAllAvailable()

    input_dir = tmp_path / "landing" / "status_history"
    input_dir.mkdir(parents=True)
    query = HistoryStream(store).follow(str(input_dir.parent), every="0 seconds")
    try:
        ingest_batch(1)
        new_task_df = table(
            spark, "tasks", [{"numero_nota": "N", "numero_objeto": "T4"}]
        )
        open_folder_store(spark, store.output_dir).table("tasks").append(new_task_df)
        ingest_batch(2)
    finally:
        query.stop()
    target_df = read_table(spark, store.output_dir, "history_target")
    assert collect_sorted(target_df, "hiso_dt_modificacao_status") == [(day(2),)]


@pytest.mark.parametrize(
    "job_type", [HistoryStream, DailyStatusCountStream, DeadlineAlertStream]
)
def test_scope_is_rebuilt_only_when_tasks_change(store, tmp_path, job_type):
    build_counts = []
    for batch_id in range(3):
        if batch_id == 2:
            write_rows(tmp_path / "tasks.parquet", "tasks", [])
        batch_path = tmp_path / "landing" / "status_history" / f"{batch_id}.parquet"
        write_rows(
            batch_path,
            "status_history",
            [make_status_change("T1", "PH", day(batch_id))],
        )
        job_type(store).follow(str(tmp_path / "landing")).awaitTermination()
        build_counts.append(len(store.table(f"{job_type.name}_scope").labels()))
    assert build_counts == [1, 1, 2]


def test_late_rows_do_not_overwrite_newer_milestones(store):
    job = run_with_replay(
        MilestoneStream,
        store,
        [
            make_status_change("T1", "PH", day(5)),
            make_status_change("T2", "PH", day(1)),
        ],
        [
            make_status_change("T1", "PH", day(2)),
            make_status_change("T1", "MSUC", day(6)),
            make_status_change("T1", "PH", day(9), "X"),
        ],
    )
    expected = [("T1", day(5), day(6)), ("T2", day(1), None)]
    assert collect_sorted(job.result(), "object_key", "ph", "msuc") == expected


def test_deadline_alerts_are_created_updated_and_cleared(store):
    job = run_with_replay(
        DeadlineAlertStream,
        store,
        [make_status_change(key, "PH", day(1)) for key in ("T1", "T2", "T3")],
        [
            make_status_change("T1", "MSUC", day(91)),
            make_status_change("T2", "PH", day(11)),
            make_status_change("T3", "CANC", day(92)),
        ],
    )
    assert collect_sorted(job.result()) == [
        ("T2", day(101), None),
        ("T3", day(91), day(92)),
    ]
    assert collect_sorted(job.result(as_of=day(100).date()), "numero_objeto") == [
        ("T3",)
    ]


def test_daily_counts_deduplicate_status_changes(store):
    job = run_with_replay(
        DailyStatusCountStream,
        store,
        [
            make_status_change("T1", "PH", day(1)),
            make_status_change("T1", "PH", day(1)),
            make_status_change("T1", "PH", day(2)),
        ],
        [
            make_status_change("T1 ", "PH ", day(1), ""),
            make_status_change("T1", "PH", day(1), "X"),
            make_status_change("T2", "PH", day(1)),
        ],
    )
    assert collect_sorted(job.result()) == [
        ("900000", date(2024, 1, 1), "PH", 2, 1),
        ("900000", date(2024, 1, 2), "PH", 1, 0),
    ]


def test_late_row_merges_adjacent_bursts(store):
    def make_changes_at_hours(*hours):
        return [make_status_change("T1", None, day(1 + hour / 24)) for hour in hours]

    job = run_with_replay(
        StatusBurstStream,
        store,
        make_changes_at_hours(0, 0, 3, 15, 18, 27),
        make_changes_at_hours(9),
    )
    assert collect_sorted(job.result()) == [("T1", day(1), day(1.75), 6)]


def test_order_start_join_matches_regardless_of_arrival_order(store):
    def make_notification(notification_id, order_id):
        return {"nota": notification_id, "ordem": order_id, "data_criacao": day(10)}

    def make_order_starts(order_id, *days):
        return [{"ordem": order_id, "data_inicio_real": day(n)} for n in days]

    job = run_with_replay(
        OrderStartStream,
        store,
        {
            "notifications": [
                make_notification("N1", "A"),
                make_notification("N3", " "),
            ],
            "work_orders": make_order_starts("B", 10),
        },
        {
            "notifications": [make_notification("N2", "B")],
            "work_orders": make_order_starts("A", 9, 40, 41)
            + make_order_starts("B", 10)
            + make_order_starts(" ", 11),
        },
    )
    assert collect_sorted(job.result()) == [
        ("N1", day(40), "A", 720.0),
        ("N2", day(10), "B", 0.0),
    ]


def test_compaction_keeps_only_latest_row_per_key(spark, store):
    backing_table = store.table("latest")
    latest_table = LatestByKeyTable(backing_table, ["key"], compact_every=2)
    for batch_id, rows in enumerate([[("a", 9), ("b", 9)], [("a", 1)], [("b", 2)]]):
        latest_table.put(make_df(spark, "key string, value int", rows), batch_id)
    assert (collect_sorted(latest_table.read()), backing_table.read().count()) == (
        [("a", 1), ("b", 2)],
        3,
    )

"""Tests for boundary conditions in the reports' business rules."""

from datetime import date, datetime, timedelta

import pytest

from mendwork.audits.history import history_sequence_gaps
from mendwork.audits.statuses import status_code_usage
from mendwork.reports import equipment, orders, tasks, text
from tests.support import day, collect_sorted, write_tables

NOTIFICATION = {"nota": "N", "tipo_nota": "ZR", "local_instalacao": "900000.1"}


def test_age_band_upper_bounds_are_inclusive(spark, tmp_path):
    ages = [-1, 0, 1, 30, 31, 90, 91, 360, 361]
    pending_task = {
        "texto_status_sistema": "",
        "texto_status_usuario": "PH",
        "codigo_code_medida": "A",
    }
    data_dir = write_tables(
        tmp_path,
        notifications=[NOTIFICATION],
        tasks=[
            dict(pending_task, numero_objeto=f"T{age}", numero_nota="N")
            for age in [*ages, ""]
        ],
        status_history=[
            {
                "hiso_cd_objeto": f"T{age}",
                "hiso_tx_breve_status": "PH",
                "hiso_dt_modificacao_status": datetime(2024, 7, 1, 23, 59)
                - timedelta(days=age),
            }
            for age in ages
        ],
    )
    band_counts = dict(
        collect_sorted(
            tasks.overdue_task_ageing(spark, data_dir), "age_band", "task_count"
        )
    )
    assert band_counts.pop("no_due_date") == 1
    assert band_counts == {
        "not_due": 2,
        "1-30": 2,
        "31-90": 2,
        "91-360": 2,
        "over_360": 1,
    }


def test_survival_curve_right_censors_open_tasks(spark, tmp_path):
    intervals = [(day(1), day(3)), (day(1), day(9)), (day(6), None), (day(1), day(50))]
    intervals += [(day(5), day(4))]
    rows = [
        {
            "numero_objeto": str(task_id),
            "data_criacao": created_at,
            "data_conclusao": completed_at,
        }
        for task_id, (created_at, completed_at) in enumerate(intervals)
    ]
    curve_df = tasks.task_survival_curve(
        spark, write_tables(tmp_path, tasks=rows), date(2024, 1, 11)
    )
    assert collect_sorted(curve_df) == [
        ("other", 2, 4, 1, 0.75),
        ("other", 8, 2, 1, 0.375),
    ]


def make_operation(start_day, end_day, **columns):
    return {
        "ct": "MEC00",
        "data_inicio": day(start_day),
        "data_fim": day(end_day),
        **columns,
    }


def test_planned_hours_are_prorated_by_day_with_exclusive_end(spark, tmp_path):
    operations = [
        make_operation(1.5, 3, trabalho=9.0),
        make_operation(5, 5, trabalho=2.0),
    ] * 2
    daily_load_df = orders.work_centre_daily_load(
        spark, write_tables(tmp_path, order_operations=operations)
    )
    hours_by_day = {
        work_day.day: hours
        for work_day, hours in collect_sorted(
            daily_load_df, "work_day", "planned_hours"
        )
    }
    assert hours_by_day == pytest.approx({1: 3.0, 2: 6.0, 5: 2.0})


def test_peak_crew_treats_adjacent_operations_as_non_overlapping(spark, tmp_path):
    intervals = [(1, 2, 3), (2, 4, 3), (3, 5, 1), (6, 7, 4)]
    operations = [
        make_operation(start, end, executantes=crew_size)
        for start, end, crew_size in intervals
    ]
    peaks_df = orders.work_centre_peak_crew(
        spark, write_tables(tmp_path, order_operations=operations)
    )
    assert collect_sorted(peaks_df) == [("MEC00", 4, day(3), 2)]


def test_breakdown_is_not_matched_to_its_own_repair(spark, tmp_path):
    def make_notification(notification_id, order_id, created_at=None):
        base_fields = {"equipamento": "E", "tipo_intervencao": "CORRETIVA"}
        return dict(
            base_fields, nota=notification_id, ordem=order_id, data_criacao=created_at
        )

    data_dir = write_tables(
        tmp_path,
        notifications=[
            make_notification("first", "O1"),
            make_notification("own", "O5", day(6)),
            make_notification("tied 1", "O8", day(9)),
            make_notification("tied 2", "O8"),
            make_notification("same moment", None, day(5)),
            make_notification("last moment", None, day(38)),
            make_notification("too late", None, day(38.001)),
        ],
        work_orders=[
            {"ordem": f"O{number}", "data_fim_real": day(number)}
            for number in (1, 5, 8)
        ],
    )
    assert dict(
        collect_sorted(
            equipment.breakdowns_after_repair(spark, data_dir), "nota", "repair_nota"
        )
    ) == {
        "own": "first",
        "tied 1": "tied 2",
        "same moment": "first",
        "last moment": "tied 1",
    }


def test_full_text_concatenates_multiple_pages_in_line_order(spark, tmp_path):
    line_numbers = range(-5, 3 * text.LINES_PER_PAGE)
    lines = [
        {"telo_cd_objeto": "T", "telo_qn_linha": n, "telo_tx_linha": str(n)}
        for n in line_numbers
    ]
    (row,) = text.task_full_text(
        spark, write_tables(tmp_path, task_text=lines[::-1])
    ).collect()
    assert row.full_text == "\n".join(map(str, line_numbers))


def test_sequence_gap_yields_one_row_regardless_of_length(spark, tmp_path):
    changes = [
        {
            "hiso_cd_objeto": "T",
            "hiso_cd_status_objeto": "S",
            "hiso_qn_modificacao_status": sequence_number,
        }
        for sequence_number in (3, 3, 4, 2**63 - 1)
    ]
    gaps_df = history_sequence_gaps(
        spark, write_tables(tmp_path, status_history=changes)
    )
    assert collect_sorted(gaps_df, "first_missing", "last_missing") == [
        (1, 2),
        (5, 2**63 - 2),
    ]


def test_status_code_usage_matches_substring_of_long_code(spark, tmp_path):
    statuses = ["PH APHS", "APHS APHS", "x" * 10_000 + "PH"]
    data_dir = write_tables(
        tmp_path, tasks=[{"texto_status_usuario": status} for status in statuses]
    )
    assert collect_sorted(status_code_usage(spark, data_dir).filter("code = 'PH'")) == [
        ("task", "PH", 1, 2)
    ]

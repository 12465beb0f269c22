"""Test load, report and audit jobs against hand-computed results for a small plant dataset."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta
from math import nan

import pytest

from mendwork.catalog import JOBS
from mendwork.loads.definitions import EQUIPMENT, HISTORY, LOCATIONS, TEXT
from tests.support import day, sort_rows, collect_sorted, write_tables

WATERMARK = day(10)
JUST_AFTER_WATERMARK = WATERMARK + timedelta(microseconds=999_999)
SENTINEL_TIMESTAMP = datetime(1900, 1, 1)
JANUARY, MARCH, APRIL = (date(2024, month, 1) for month in (1, 3, 4))
SITE, OTHER_SITE = "900000", "900001"
PUMP = f"{SITE}.1000.P"
TANK = f"{OTHER_SITE}..T"
ABROAD = "900024.1"


def make_records(columns, *rows):
    return [dict(zip(columns.split(), row)) for row in rows]


HISTORY_COLUMNS = (
    "hiso_cd_objeto hiso_tx_breve_status hiso_cd_status_objeto hiso_dt_modificacao_status "
    "hiso_df_atualizacao_ods hiso_in_status_inativo hiso_cd_usuario_modificacao"
)
EQUIPMENT_COLUMNS = "equi_cd_equipamento loin_nm_local_instalacao equi_df_atualizacao_ods equi_tx_descricao"
LOCATION_COLUMNS = "loin_nm_local_instalacao loin_df_atualizacao_ods loin_tx_descricao"

SOURCE_RECORDS = {
    "notifications": make_records(
        "nota tipo_nota local_instalacao data_criacao ordem status_sistema status_usuario "
        "equipamento tipo_intervencao data_fim_desejado data_encerramento",
        ("N1", "ZR", PUMP, day(1), "O1", "MSPR", "", "moved", "CORRETIVA"),
        ("N2", "ZR", None, day(1)),
        (
            "N3",
            "Z1",
            PUMP,
            day(1.5),
            "O1",
            "MSPR",
            "LUPA IMED",
            "moved",
            "CORRETIVA",
            day(182),
        ),
        (
            "N4",
            "Z1",
            PUMP,
            day(5),
            "O1",
            "MSPR",
            "PPRO",
            "moved",
            "CORRETIVA",
            day(183),
        ),
        ("N5", "Z2", PUMP, day(15), " ", "XXXX", "SUMS", "moved", "CORRETIVA"),
        (
            "N6",
            "Z2",
            TANK,
            day(2),
            "O9",
            "MSEN",
            "LUCA",
            "b",
            "CORRETIVA",
            day(3),
            day(4),
        ),
        ("N7", None, TANK, day(2), "O2", None, "IMED", "a", "CORRETIVA"),
    ),
    "tasks": make_records(
        "numero_objeto numero_nota codigo_code_medida data_criacao texto_status_sistema "
        "texto_status_usuario numero_ordem_manuntecao texto_breve_medida",
        ("T1", "N1", "B", day(1), "MEDA", "PH MSUC", "O1", "CORROSÃO; trincado"),
        ("T2", "N1", "A", day(13), "MEDA", "MREL", None),
        ("T 3", "N1", "A", day(2), "MEDA", "APHS", "O1"),
        *[("T4", "N2", "A", day(2), None, "PH", "O9")] * 2,
        ("T5", "N0", "A", day(2), "MEDA", "", " "),
    ),
    "status_history": make_records(
        HISTORY_COLUMNS,
        ("T1", "PH", "E1", day(1), day(2), None, "ana "),
        ("T1 ", "MSUC", "E2", day(91), day(93), None, "ana"),
        *[("T2", "PH", "E1", day(9), WATERMARK, None, "")] * 2,
        ("T2", "CANC", "E3", day(11), WATERMARK),
        ("T3", "PH", "E1", day(3), None),
        ("T4", "PH", "E1", day(4), None),
        ("T4", "MSUC", "E2", day(6), None),
        ("T9", "PH", "E1", day(4), None, "X"),
    ),
    "history_target": make_records(
        HISTORY_COLUMNS,
        ("T1", "PH", "E1", day(1), day(2)),
        ("T1", "PH", "E1", day(1), day(2), " "),
        ("T8 ", "msuc", "E2", day(3), SENTINEL_TIMESTAMP, ""),
        ("T8", "PH", "E1", SENTINEL_TIMESTAMP, day(3), ""),
        ("T8", "CANC", "E3", day(4), day(4), "X"),
    ),
    "task_text": make_records(
        "telo_cd_objeto telo_qn_linha telo_tx_linha telo_df_atualizacao_ods",
        ("T1", 1, "corrosa\N{COMBINING TILDE}o", WATERMARK),
        ("T1", 1, "corrosão e trinca", JUST_AFTER_WATERMARK),
        (" T1", None, "trinca", None),
        ("", 1, "trinca", None),
    ),
    "work_orders": make_records(
        "ordem data_hora_atualizacao_ods status_sistema_ordem status_usuario_ordem "
        "data_inicio_real data_fim_real data_ence",
        ("O1", day(1), "ABER", ""),
        ("O1", day(2), "ENCE", "", day(3), day(5), day(180.9)),
        *[("O2", day(2), "lib", "")] * 2,
        (None, day(2), None, "XXXX"),
    ),
    "order_operations": make_records(
        "ordem trabalho trabalho_real duracao unidade_duracao data_inicio data_fim",
        *[("O1", 8.0, 2.0, 30.0, " min", day(3), day(4))] * 2,
        ("O1", 2.0, 3.0, 1.0, "D", day(4), day(5)),
        ("O1", nan, nan, 9.0, "WK"),
        ("O8", 1.0, 1.0),
    ),
    "equipment_source": make_records(
        EQUIPMENT_COLUMNS,
        ("moved", PUMP, day(11), "superseded"),
        ("moved", TANK, day(12), None),
        ("new", PUMP, day(11), "Null"),
        ("new", PUMP, day(11), "NULL"),
        ("stale", PUMP, WATERMARK, "Null"),
        ("undated", PUMP, None, "  "),
        ("abroad", ABROAD, day(20), " padded"),
        (None, PUMP, day(11), "keyless"),
    ),
    "equipment_target": make_records(
        EQUIPMENT_COLUMNS,
        ("moved", PUMP, day(1), "old"),
        ("moved", TANK, day(2), None),
        ("stale", PUMP, day(1), "old"),
        ("deleted", PUMP, day(1), "Null"),
    ),
    "location_source": make_records(LOCATION_COLUMNS, (PUMP, day(1)), (TANK, None)),
    "location_target": make_records(LOCATION_COLUMNS, (PUMP, day(1))),
    "sync_control": make_records(
        "nome_tabela ultima_atualizacao",
        (EQUIPMENT.name, None),
        *((load.name, WATERMARK) for load in (EQUIPMENT, HISTORY, TEXT)),
    ),
}


def make_example(*rows, columns="", where="true"):
    return rows, columns.split(), where


EXAMPLES = {
    "load_then_report": make_example(
        ("T1", day(91), day(91), day(91)),
        ("T2", day(9), day(11), None),
        ("T 3", None, None, None),
        ("T4", None, None, None),
        columns="numero_objeto dt_venc dt_encerramento due_before_load",
    ),
    "upsert_with_null_markers": make_example(
        *[("moved", TANK, day(12), None)] * 2,
        ("new", PUMP, day(11), "NULL"),
        ("stale", PUMP, WATERMARK, None),
        ("undated", PUMP, None, "  "),
        ("abroad", ABROAD, day(20), " padded"),
        ("deleted", PUMP, day(1), "Null"),
        columns=EQUIPMENT_COLUMNS,
    ),
    "load_counts_by_site": make_example(
        (EQUIPMENT.name, SITE, 4, 2, 1, 1),
        (EQUIPMENT.name, OTHER_SITE, 1, 0, 1, 0),
        (LOCATIONS.name, SITE, 1, 0, 1, 0),
        (LOCATIONS.name, OTHER_SITE, 1, 1, 0, 0),
        (HISTORY.name, SITE, 4, 4, 0, 0),
        (TEXT.name, SITE, 1, 1, 0, 0),
    ),
    "load_freshness": make_example(
        (EQUIPMENT.name, 2, WATERMARK, day(20), "2024-01-20 00:00:00", 6, 1, 1),
        (LOCATIONS.name, 0, None, day(1), "2024-01-01 00:00:00", 1, 0, 1),
        (HISTORY.name, 1, WATERMARK, day(93), "2024-04-02 00:00:00", 1, 3, 4),
        (TEXT.name, 1, WATERMARK, JUST_AFTER_WATERMARK, "2024-01-10 00:00:00", 1, 1, 2),
    ),
    "milestones_from_old_loads": make_example(
        ("T1", day(1), None, None, None), ("T8", None, day(3), None, None)
    ),
    "repair_equipment_target": make_example(
        ("moved", TANK, day(12), None),
        ("new", PUMP, day(11), "Null"),
        ("stale", PUMP, WATERMARK, "Null"),
        ("undated", PUMP, None, "  "),
        ("deleted", PUMP, day(1), "Null"),
        columns=EQUIPMENT_COLUMNS,
    ),
    "repair_history_target": make_example(
        ("T1", "PH", "E1", day(1), day(2), None, None),
        ("T8 ", "msuc", "E2", day(3), None, None, None),
        ("T8", "PH", "E1", None, day(3), None, None),
        ("T8", "CANC", "E3", day(4), day(4), "X", None),
        columns=HISTORY_COLUMNS,
    ),
    "task_backlog_rollup": make_example(
        (2, SITE, "1000", 3, 1, 1, 1, 0),
        (2, None, None, 1, 0, 0, 0, 1),
        (1, SITE, None, 3, 1, 1, 1, 0),
        (1, None, None, 1, 0, 0, 0, 1),
        (0, None, None, 4, 1, 1, 1, 1),
    ),
    "task_deadline_compliance": make_example(
        (SITE, MARCH, 1, 0, 0, 0, 1.0),
        (SITE, JANUARY, 0, 0, 1, 0, None),
        (None, JANUARY, 0, 1, 0, 0, 0.0),
    ),
    "daily_task_backlog": make_example(
        (SITE, date(2021, 7, 1), 0, 0, 0),
        (SITE, date(2024, 1, 1), 1, 0, 1),
        (SITE, date(2024, 1, 2), 1, 0, 2),
        (SITE, date(2024, 1, 13), 1, 1, 2),
        (SITE, date(2024, 3, 31), 0, 1, 1),
        (SITE, date(2024, 6, 30), 0, 0, 1),
        where="opened + closed > 0 OR backlog_day NOT BETWEEN '2021-07-02' AND '2024-06-29'",
    ),
    "pending_tasks_with_closed_orders": make_example(("T 3", "O1", day(180.9), 3)),
    "search_task_text": make_example(
        ("T1", "corrosao", True, 1), ("T1", "trinca", False, 2)
    ),
    "status_transitions": make_example(
        ("PH", "MSUC", 2, 2, 46 * 24.0), ("PH", "CANC", 1, 1, 48.0)
    ),
    "task_process_variants": make_example(
        ("PH>MSUC", 2, 46.0), ("PH>CANC", 1, 2.0), ("PH", 1, 0.0)
    ),
    "approx_history_flooders": make_example(
        *(
            ("object", f"T{n}", row_count)
            for n, row_count in [(1, 2), (2, 3), (3, 1), (4, 2), (9, 1)]
        ),
        ("user", "ana", 2),
    ),
    "notification_backlog_cube": make_example(
        ("site_type", SITE, "Z1", 2, 2, 1, 1),
        ("site_type", SITE, "Z2", 1, 1, 0, 0),
        ("site_type", OTHER_SITE, "Z2", 1, 0, 0, 0),
        ("site", SITE, None, 3, 3, 1, 1),
        ("site", OTHER_SITE, None, 1, 0, 0, 0),
        ("type", None, "Z1", 2, 2, 1, 1),
        ("type", None, "Z2", 2, 1, 0, 0),
        ("all", None, None, 4, 3, 1, 1),
    ),
    "notification_flow_lead_times": make_example(
        (SITE, JANUARY, 4, 3, 2, 3, 1.75, 3.5),
        (OTHER_SITE, JANUARY, 2, 1, 0, 0, None, None),
        (None, JANUARY, 1, 0, 0, 0, None, None),
    ),
    "shutdown_work_scope": make_example((SITE, 3, 1, 3, 6.0)),
    "order_work_totals": make_example(
        ("O1", 3, 10.0, 5.0, 24.5, 0.5, day(3), day(5)),
        ("O2", 0, 0.0, 0.0, 0.0, None, None, None),
    ),
    "equipment_failure_intervals": make_example(
        ("moved", 3, date(2024, 1, 15), 7.0, 4),
        *((code, 1, date(2024, 1, 2), None, None) for code in "ab"),
    ),
    "worst_equipment_by_site": make_example(
        (SITE, 1, "moved", 4, 5.0, 1.0),
        (OTHER_SITE, 1, "a", 1, 0.0, 0.5),
        (OTHER_SITE, 2, "b", 1, 0.0, 0.5),
    ),
    "location_tree_rollup": make_example(
        (SITE, 1, 4, 4, 3),
        (f"{SITE}.1000", 2, 4, 4, 3),
        (PUMP, 3, 4, 4, 3),
        (OTHER_SITE, 1, 2, 1, 1),
        (f"{OTHER_SITE}.T", 2, 2, 1, 1),
    ),
    "reconcile_equipment": make_example(
        ("moved", day(12), day(2), 2, "doubled", False),
        ("new", day(11), None, 0, "missing", False),
        ("stale", WATERMARK, day(1), 1, "stale", True),
        ("undated", None, None, 0, "missing", True),
        ("abroad", None, None, 0, "out_of_scope", False),
        ("deleted", None, day(1), 1, "deleted", False),
    ),
    "reconcile_locations": make_example(
        (PUMP, day(1), day(1), 1, "current", False),
        (TANK, None, None, 0, "missing", False),
    ),
    "reconcile_history": make_example(
        (JANUARY, 3, 2, 1), (APRIL, 1, 1, 0), (None, 1, 1, 0)
    ),
    "equipment_column_changes": make_example(
        ("loin_nm_local_instalacao", 2, 1, 0),
        ("equi_tx_descricao", 2, 1, 1),
        ("equi_df_atualizacao_ods", 2, 2, 0),
        where="changed_rows > 0",
    ),
    "orphan_reference_counts": make_example(
        ("task_notification", 6, 0, 1, 1),
        ("history_task", 9, 0, 1, 1),
        ("text_task", 4, 1, 0, 0),
        ("task_order", 6, 2, 2, 1),
        ("notification_order", 7, 2, 1, 1),
        ("operation_order", 5, 0, 1, 1),
        ("notification_equipment", 7, 1, 2, 2),
        ("equipment_location", 8, 0, 1, 1),
    ),
    "object_key_space_losses": make_example(("T1", 2, 2, 3, 2), ("T 3", 1, 0, 0, 0)),
    "missing_value_profile": make_example(
        ("equipment_source", "equi_tx_descricao", 8, 1, 1, 2, 1, 10),
        ("location_source", "loin_tx_descricao", 2, 2, 0, 0, 0, None),
        where="column_name LIKE '%descricao'",
    ),
    "unclassified_statuses": make_example(
        ("task", "MEDA", "MREL", 1),
        ("task", None, "PH", 1),
        ("notification", "XXXX", "SUMS", 1),
        ("order", "lib", "", 2),
    ),
    "stages_against_backlog": make_example(
        ("task", "5 - QUITADA/ENCERADA", 1, 0, 1, 0),
        ("task", "2 - APROV PH/AGUARD LIB DA OP", 1, 1, 0, 0),
        ("task", "Verificar", 2, 0, 0, 1),
        ("notification", "4 - ORDEM GERADA", 2, 2, 0, 0),
        ("notification", "5 - QUITADA/ENCERRADA", 1, 0, 0, 1),
        ("notification", "VERIFICAR", 1, 1, 0, 0),
    ),
    "task_status_mismatches": make_example(
        ("T2", "PH", False, True, day(9)),
        ("T2", "CANC", False, True, day(11)),
        ("T 3", "PH", False, True, day(3)),
    ),
    "history_arrival_delay": make_example(
        (date(2024, 1, 2), 1, 0, 24.0, 24.0),
        (date(2024, 1, 10), 3, 0, 8.0, 24.0),
        (date(2024, 4, 2), 1, 1, 48.0, 48.0),
    ),
}

IDEMPOTENT_EXAMPLES = (
    "load_then_report",
    "upsert_with_null_markers",
    "repair_equipment_target",
    "repair_history_target",
)


@pytest.fixture(scope="module")
def plant(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("plant"), **SOURCE_RECORDS)


@pytest.fixture(scope="module")
def answers(spark, plant):
    """Run the jobs concurrently, since query planning for a small job uses only one core."""

    def run_job(job_name):
        _, columns, where = EXAMPLES[job_name]
        return collect_sorted(
            JOBS[job_name](spark.newSession(), plant).filter(where), *columns
        )

    executor = ThreadPoolExecutor(max_workers=6)
    yield {job_name: executor.submit(run_job, job_name) for job_name in EXAMPLES}
    executor.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_returns_expected_rows(answers, name):
    assert answers[name].result() == sort_rows(EXAMPLES[name][0])


@pytest.mark.parametrize("name", IDEMPOTENT_EXAMPLES)
def test_job_is_idempotent(spark, plant, tmp_path, name):
    first_run_rows, second_run_rows = (
        collect_sorted(
            JOBS[name](spark, plant, output_dir=str(tmp_path)).drop("due_before_load")
        )
        for _ in range(2)
    )
    assert first_run_rows == second_run_rows

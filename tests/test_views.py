"""Tests for every stage and flag in the views, including quirks that reports depend on."""

from datetime import datetime

import pytest

from mendwork.operators.columns import SchemaMismatchError
from mendwork.plans import views
from mendwork.plans.history import status_milestones
from tests.support import day, collect_sorted, table

TASK_CASES = [
    ("MEDE", "SSUC", "", "7 - SSUC", "pend"),
    ("MSUC", "CANC", "", "6 - ELIMINADA", "canc"),
    ("XXXX", "ELIM", "", "6 - ELIMINADA", "canc"),
    ("MEDE MSUC", "", "", "5 - QUITADA/ENCERADA", "quit"),
    ("MSUC MREL", "", "", "5 - QUITADA/ENCERADA", "canc"),
    ("MEDE", "RECB", "42", "4 - MEDE - AG. QUITAR/ENCERRAR", "pend"),
    ("XXXX", "RECB", "42", "4 - ORDEM GERADA", "pend"),
    ("XXXX", "RECB", "  ", "3 - TRIADA/GERAR ORDEM", "pend"),
    ("XXXX", "RECB", None, "Verificar", "pend"),
    ("XXXX", "CTEC PH", "", "1 - RTI NOVA - AGUARD APROV PH", "pend"),
    ("XXXX", "XPHX", "", "2 - APROV PH/AGUARD LIB DA OP", "pend"),
    ("msuc", "", "", "Verificar", "pend"),
    ("MSUC", None, "", "Verificar", ""),
]

CLOSED = {"data_encerramento": day(2)}
EDITED = {"data_ultima_modificacao": day(1)}
UNDATED = {}
NOTIFICATION_CASES = [
    ("MSEN MREL", "", None, CLOSED, "6 - ELIMINADA", "canc"),
    ("MSEN", "", None, CLOSED, "5 - QUITADA/ENCERRADA", "canc"),
    ("MSPR", "IMED", "", UNDATED, "4 - ORDEM GERADA", "pend imed_pria inc2"),
    ("MSPR", "SUSP", "42", UNDATED, "4 - ORDEM GERADA", "pend inc3"),
    ("MSPR", "", None, EDITED, "1 - AVALIAR/TRIAR NOTA", "quit"),
    ("MSPR", "SUSP", None, UNDATED, "2 - SUSPENSA", "pend susp"),
    ("MSPR", "TRIA SUSP", None, UNDATED, "2 - SUSPENSA", "pend inc1"),
    ("MSPR", "TRIA LUPA", None, UNDATED, "3 - TRIADA/GERAR ORDEM", "pend parada_ums"),
    ("MSDI", "IMPD", None, UNDATED, "0 - AGUARD.LIB/APROV", "pend impd"),
    ("MSEN", None, None, CLOSED, "VERIFICAR", ""),
]

ORDER_CASES = [
    ("", "", "1", "0 - Arquivamento SAP", ""),
    ("ABER", None, "1", "0 - Arquivamento SAP", ""),
    ("ABER", "ELIM", "1", "1 - Ordem Aberta", "aber"),
    ("ABER", "", None, "1 - Ordem Aberta", ""),
    ("LIB  CONF", "", "1", "4 - Ordem Conf.Final", "lib_conf"),
    ("LIB  CNPA CONF", "", "1", "3 - Ordem Conf.Parcial", "lib_cnpa lib_conf"),
    ("LIB CONF", "", "1", "2 - Ordem Liberada", "lib_conf"),
    ("LIB", "", "1", "2 - Ordem Liberada", "lib"),
    ("ENTE NEXE", "", "1", "6 - Ordem Eliminada/ Não Executada", "ente"),
    ("ENTE", "", "1", "5 - Ordem Encerrada tecnicamente", "ente"),
    ("ENCE", "", "1", "6 - Ordem Comercialmente", "ence"),
    ("XXXX", "", "1", "Verificar", ""),
]


def get_active_flags(row):
    return " ".join(name for name, value in row.asDict().items() if value == 1)


def make_status_change(key, code, changed_at, inactive=None):
    return {
        "hiso_cd_objeto": key,
        "hiso_tx_breve_status": code,
        "hiso_dt_modificacao_status": changed_at,
        "hiso_in_status_inativo": inactive,
    }


def build_task_report(
    spark, tasks, text=(), history=(), blank_is_active=False, ignore_case=False
):
    """Return report rows for one notification's tasks in input order. Keys default to T0, T1, etc."""
    task_rows = [
        {
            "numero_nota": "N",
            "numero_objeto": f"T{n}",
            "numero_interno_medida": f"{n:02}",
        }
        | task
        for n, task in enumerate(tasks)
    ]
    detail_df = views.task_detail(
        table(
            spark,
            "notifications",
            [{"nota": "N", "tipo_nota": "ZR"}, {"nota": "untyped"}],
        ),
        table(spark, "tasks", task_rows),
        table(spark, "task_text", text),
        status_milestones(
            table(spark, "status_history", history), blank_is_active, ignore_case
        ),
    )
    return sorted(
        views.task_report(detail_df, ignore_case).collect(),
        key=lambda r: r.medida_nr_int,
    )


def test_task_stages_and_flags(spark):
    input_columns = (
        "texto_status_sistema",
        "texto_status_usuario",
        "numero_ordem_manuntecao",
    )
    report = build_task_report(
        spark, [dict(zip(input_columns, case)) for case in TASK_CASES]
    )
    assert [(row.sit_medida, get_active_flags(row)) for row in report] == [
        c[3:] for c in TASK_CASES
    ]


def test_deadline_uses_highest_priority_code(spark):
    approved_at = datetime(2024, 1, 31, 10, 30)
    deadlines = {
        "A": approved_at,
        "BA": approved_at,
        "B": datetime(2024, 4, 30, 10, 30),
        "C": datetime(2025, 1, 25, 10, 30),
        "D": datetime(2026, 1, 20, 10, 30),
        "X": None,
        None: None,
    }
    history = [
        make_status_change(f"T{n}", "PH", approved_at) for n in range(len(deadlines))
    ]
    report = build_task_report(
        spark, [{"codigo_code_medida": code} for code in deadlines], (), history
    )
    assert {row.crit_selec: row.dt_venc for row in report} == deadlines


def test_notification_without_tasks_produces_one_placeholder_row(spark):
    (row,) = build_task_report(spark, [])
    assert (row.nota_nr, row.descricao, row.cod_resp, row.status) == (
        "--",
        "Med:  ",
        "-",
        " ",
    )
    assert (row.sit_medida, get_active_flags(row)) == ("Verificar", "")


def test_task_appears_once_per_text_line(spark):
    padded_task = {
        "texto_breve_medida": " pump ",
        "numero_interno_parte": " 2 ",
        "numero_medida": "3",
    }
    tasks = [padded_task, {}]
    text = [
        {"telo_cd_objeto": "T0 ", "telo_tx_linha": line} for line in (" a", " a", None)
    ]
    assert sorted(
        (row.nota_nr, row.descricao) for row in build_task_report(spark, tasks, text)
    ) == [
        ("N--", "Med:  "),
        ("N-2-3", "Med: pump "),
        ("N-2-3", "Med: pump a"),
        ("N-2-3", "Med: pump a"),
    ]


def test_milestones_ignore_trailing_spaces_and_later_deactivation(spark):
    history = [
        make_status_change("T0", "PH", day(1)),
        make_status_change("T0", "PH  ", day(3)),
        make_status_change("T0", "PH", day(5), "X"),
        make_status_change("T0", "PH", day(7), ""),
        make_status_change("T0", "MSUC", day(8)),
        make_status_change("T0", "CANC", day(9)),
        make_status_change("T1", "PH", day(1)),
    ]
    tasks = [{"numero_objeto": "T0 "}, {"numero_objeto": "T 1"}]
    report = build_task_report(spark, tasks, (), history)
    assert [(row.dt_ph, row.dt_encerramento) for row in report] == [
        (day(3), day(8)),
        (None, None),
    ]


def test_blank_flags_and_lowercase_codes_match_when_enabled(spark):
    task = {
        "texto_status_sistema": "msuc",
        "texto_status_usuario": "",
        "codigo_code_medida": "a",
    }
    history = [make_status_change("T0", "ph", day(7), "")]
    (row,) = build_task_report(
        spark, [task], (), history, blank_is_active=True, ignore_case=True
    )
    assert (row.dt_venc, get_active_flags(row), row.status) == (day(7), "quit", "msuc ")


def test_task_type_and_days_allowed_are_configurable(spark):
    notification_rows = [
        {"nota": type_code, "tipo_nota": type_code} for type_code in ("Q", "ZR")
    ]
    notifications_df = table(spark, "notifications", notification_rows)
    task = {"numero_nota": "Q", "numero_objeto": "T", "codigo_code_medida": "E"}
    milestones_df = status_milestones(
        table(spark, "status_history", [make_status_change("T", "PH", day(1))])
    )
    detail_df = views.task_detail(
        notifications_df,
        table(spark, "tasks", [task]),
        table(spark, "task_text", []),
        milestones_df,
        "Q",
    )
    assert collect_sorted(
        views.task_report(detail_df, days_allowed={"E": 3}), "dt_venc"
    ) == [(day(4),)]
    assert collect_sorted(
        views.notification_report(notifications_df, task_type="Q"), "nota_nr"
    ) == [("ZR",)]


def test_task_with_null_join_key_is_kept_unmatched(spark):
    keys = (None, "", " ")
    detail_df = views.task_detail(
        table(spark, "notifications", [{"nota": "N", "tipo_nota": "ZR"}]),
        table(spark, "tasks", [{"numero_nota": "N"}] * 2),
        table(
            spark,
            "task_text",
            [{"telo_cd_objeto": key, "telo_tx_linha": "x"} for key in keys],
        ),
        status_milestones(
            table(
                spark,
                "status_history",
                [make_status_change(k, "PH", day(1)) for k in keys],
            )
        ),
    )
    columns = (
        "nota_nota",
        "medida_numero_nota",
        "txt_longo_telo_tx_linha",
        "status_ph",
    )
    assert collect_sorted(detail_df, *columns) == [("N", "N", None, None)] * 2


def test_notification_stages_and_flags(spark):
    rows = [
        dict(
            dates,
            tipo_nota="Z1",
            status_sistema=system_status,
            status_usuario=user_status,
            ordem=order_id,
        )
        for system_status, user_status, order_id, dates, *_ in NOTIFICATION_CASES
    ]
    excluded_rows = [{"tipo_nota": "ZR"}, {"tipo_nota": None}]
    report = views.notification_report(
        table(spark, "notifications", rows + excluded_rows)
    ).collect()
    assert [(r.sit_notas, get_active_flags(r)) for r in report] == [
        c[4:] for c in NOTIFICATION_CASES
    ]


def test_contingency_follows_rule_order_not_status_order(spark):
    labels = {
        "CNTA CNTN": "Contingenciamento Não Necessário",
        "CNTS CONT": "Contingenciado/Análise Cont",
        "CNTA CNTS": "Contingenciamento Necessário",
        "CNTA": "Avaliar Nec. Contingenciamento",
        "TRIA": None,
    }
    rows = [
        {"tipo_nota": "Z1", "status_sistema": "", "status_usuario": user_status}
        for user_status in labels
    ]
    report_df = views.notification_report(table(spark, "notifications", rows))
    assert [row.contingenciamento for row in report_df.collect()] == list(
        labels.values()
    )


def test_order_stages_and_flags(spark):
    input_columns = ("status_sistema_ordem", "status_usuario_ordem", "ordem")
    orders_df = table(
        spark, "work_orders", [dict(zip(input_columns, case)) for case in ORDER_CASES]
    )
    report = views.work_order_report(orders_df).collect()
    assert [(row.sit_ordem, get_active_flags(row)) for row in report] == [
        c[3:] for c in ORDER_CASES
    ]


def test_register_views_validates_required_columns(spark):
    session = spark.newSession()
    tables = {name: table(session, name, [{}]) for name in views.NEEDED_COLUMNS}
    with pytest.raises(SchemaMismatchError, match="work_orders lacks the columns tam"):
        views.register_views(
            session, tables | {"work_orders": tables["work_orders"].drop("tam")}
        )
    assert not session.catalog.tableExists("view_task_detail")

    views.register_views(session, tables)
    assert collect_sorted(session.sql("SELECT sit_ordem FROM view_work_orders")) == [
        (ORDER_CASES[0][3],)
    ]

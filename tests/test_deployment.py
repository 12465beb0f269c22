"""Tests for deploying the reporting views as persistent catalog views."""

from uuid import uuid4

import pytest

from mendwork.cli import main
from mendwork.loads.control import ControlTable
from mendwork.loads.definitions import HISTORY, TEXT
from mendwork.plans.stored_views import create_views
from mendwork.plans.views import NEEDED_COLUMNS
from mendwork.reports.deployment import deploy_views
from mendwork.sources.metastore import CatalogDatabase
from mendwork.sources.parquet import open_folder_store
from mendwork.sql_definitions import load_sql_definition
from tests.support import assert_equals_sql, day, collect_sorted, table, write_tables


@pytest.fixture
def database():
    return f"plant_{uuid4().hex}"


def make_text_line(text, updated_at):
    return {TEXT.key: "T1", "telo_tx_linha": text, TEXT.change_time: updated_at}


def make_approval(approved_at, inactive=None):
    return {
        HISTORY.key: "T1",
        "hiso_tx_breve_status": "PH",
        "hiso_dt_modificacao_status": approved_at,
        "hiso_in_status_inativo": inactive,
        HISTORY.change_time: approved_at,
    }


@pytest.fixture
def data(tmp_path):
    return write_tables(
        tmp_path / "data",
        notifications=[
            {"nota": "N1", "tipo_nota": "ZR", "local_instalacao": "900000.1"}
        ],
        tasks=[
            {"numero_nota": "N1", "numero_objeto": "T1", "texto_breve_medida": "Pump"}
        ],
        task_text=[make_text_line("leaks", day(2))],
        status_history=[make_approval(day(3))],
        history_target=[make_approval(day(1), inactive="")],
    )


def test_all_views_are_readable_from_new_session(
    spark, awkward_data, tmp_path, database
):
    catalog = CatalogDatabase(spark, database)
    catalog.create(str(tmp_path))
    for name in NEEDED_COLUMNS:
        catalog.table(name).link(f"{awkward_data}/{name}.parquet")
    view_names = create_views(catalog, "task_text", "status_history")
    new_session = spark.newSession()

    assert len(view_names) == 5
    for name in view_names:
        assert new_session.catalog.getTable(f"{database}.{name}").tableType == "VIEW"
        assert_equals_sql(
            new_session.table(f"{database}.{name}"),
            load_sql_definition(name),
            awkward_data,
        )
    assert (
        "view_task_detail"
        in new_session.sql(f"SHOW CREATE TABLE {database}.view_tasks").first()[0]
    )


def test_views_reflect_each_load_and_redeploy_preserves_data(
    spark, data, tmp_path, database
):
    def read_report():
        return collect_sorted(
            spark.newSession().table(f"{database}.view_tasks"), "descricao", "dt_ph"
        )

    deploy_args = [
        "deploy",
        "--data",
        data,
        "--store",
        str(tmp_path),
        "--database",
        database,
    ]
    load_args = [
        "load",
        "--source",
        data,
        "--target",
        f"catalog:{database}",
        "--only",
        "text",
    ]
    main(deploy_args)
    assert read_report() == [("Med: Pump ", None)]
    main([*load_args, "history"])
    assert read_report() == [("Med: Pump leaks", day(3))]

    new_text_df = table(spark, TEXT.source, [make_text_line("rusts", day(4))])
    open_folder_store(spark, data).table(TEXT.source).append(new_text_df)
    main([*load_args, "history"])
    files_before = set(tmp_path.rglob("*"))
    main(deploy_args)
    assert set(tmp_path.rglob("*")) == files_before
    assert read_report() == [("Med: Pump leaks", day(3)), ("Med: Pump rusts", day(3))]
    watermarks = ControlTable(CatalogDatabase(spark, database)).marks()
    assert watermarks == {HISTORY.name: day(3), TEXT.name: day(4)}


def test_deploy_rejects_source_table_with_appended_writes(spark, data, database):
    store = open_folder_store(spark, data)
    store.table("notifications").append(table(spark, "notifications", [{"nota": "N2"}]))
    with pytest.raises(ValueError, match="notifications must lie in"):
        deploy_views(store, database, data)

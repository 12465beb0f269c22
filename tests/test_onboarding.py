"""Tests for onboarding new sites into target tables with existing incremental loads."""

import pytest

from mendwork.cli import main
from mendwork.loads.control import CONTROL_TABLE
from mendwork.loads.definitions import EQUIPMENT, HISTORY, LOADS, LOCATIONS, TEXT
from mendwork.loads.onboarding import onboard_new_sites
from mendwork.sources.parquet import read_table
from tests.support import day, collect_sorted, write_tables

REGULAR_MARK = day(20)
OLD_SITE, NEW_SITE = "900000.1", "900024.1"


def make_equipment(code, path, updated_at):
    return {
        EQUIPMENT.key: code,
        EQUIPMENT.path: path,
        EQUIPMENT.change_time: updated_at,
    }


@pytest.fixture
def data(tmp_path):
    return write_tables(
        tmp_path,
        equipment_source=[
            make_equipment("left", NEW_SITE, day(7)),
            make_equipment("came", NEW_SITE, day(5)),
            make_equipment("undated", NEW_SITE, None),
            make_equipment(None, NEW_SITE, day(30)),
            make_equipment("waiting", OLD_SITE, day(25)),
        ],
        equipment_target=[
            make_equipment("left", OLD_SITE, day(8)),
            *[make_equipment("came", OLD_SITE, day(4))] * 2,
        ],
        location_source=[{LOCATIONS.key: NEW_SITE, LOCATIONS.change_time: day(2)}],
        location_target=[{LOCATIONS.key: NEW_SITE, LOCATIONS.change_time: day(9)}],
        notifications=[{"nota": "N1", "tipo_nota": "ZR", "local_instalacao": NEW_SITE}],
        tasks=[{"numero_nota": "N1", "numero_objeto": "T1"}],
        status_history=[
            {HISTORY.key: "T1", HISTORY.change_time: ts} for ts in (None, day(3))
        ],
        sync_control=[
            {
                "nome_tabela": load.name,
                "ultima_atualizacao": REGULAR_MARK,
                "usuario": "nightly",
            }
            for load in LOADS
        ],
    )


def test_onboarding_runs_full_load_then_resumes_from_separate_watermarks(
    spark, data, caplog
):
    initial_control_rows = collect_sorted(read_table(spark, data, CONTROL_TABLE))
    assert collect_sorted(onboard_new_sites(spark, data, data)) == [
        ("EQUIPAMENTO_NOVOS", True, 1, 2, 4, day(7), REGULAR_MARK),
        ("HISTORICO_STATUS_MEDIDA_NOVOS", True, 2, 0, 2, day(3), REGULAR_MARK),
        ("LOCAL_INSTALACAO_NOVOS", True, 0, 1, 1, day(2), REGULAR_MARK),
        ("TEXTO_LONGO_MEDIDA_NOVOS", True, 0, 0, 0, None, REGULAR_MARK),
    ]
    assert "EQUIPAMENTO_NOVOS has no mark" in caplog.text
    assert collect_sorted(
        read_table(spark, data, EQUIPMENT.target), EQUIPMENT.key, EQUIPMENT.path
    ) == [
        *[("came", NEW_SITE)] * 2,
        ("left", OLD_SITE),
        ("undated", NEW_SITE),
    ]
    assert set(initial_control_rows) < set(
        collect_sorted(read_table(spark, data, CONTROL_TABLE))
    )

    assert collect_sorted(onboard_new_sites(spark, data, data)) == [
        ("EQUIPAMENTO_NOVOS", False, 0, 0, 4, day(7), REGULAR_MARK),
        ("HISTORICO_STATUS_MEDIDA_NOVOS", False, 0, 0, 2, day(3), REGULAR_MARK),
        ("LOCAL_INSTALACAO_NOVOS", False, 0, 0, 1, day(2), REGULAR_MARK),
        ("TEXTO_LONGO_MEDIDA_NOVOS", True, 0, 0, 0, None, REGULAR_MARK),
    ]


def test_cli_sets_sites_and_control_names(spark, data):
    cli_args = ["--sites", "900000", "--control-name", EQUIPMENT.name, "CATCH_UP"]
    main(["run", "onboard_new_sites", "--data", data, "--store", data, *cli_args])
    control_df = read_table(spark, data, CONTROL_TABLE).filter("usuario != 'nightly'")
    assert collect_sorted(control_df, "nome_tabela", "ultima_atualizacao") == [
        ("CATCH_UP", day(25))
    ]


@pytest.mark.parametrize(
    "names",
    [{TEXT.name: HISTORY.name}, {TEXT.name: "X", HISTORY.name: "X"}, {"MISSPELT": "X"}],
)
def test_rejects_duplicate_and_unknown_control_names(spark, empty_data, names):
    with pytest.raises(ValueError):
        onboard_new_sites(spark, empty_data, control_names=names)

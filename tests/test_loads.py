"""Tests for load behavior on reruns, invalid input and interrupted runs."""

import pytest

from mendwork.cookbook.extracting import (
    control_after_text_load,
    locations_with_audit_columns,
)
from mendwork.loads.control import ControlTable
from mendwork.loads.definitions import EQUIPMENT, HISTORY, LOCATIONS, TEXT
from mendwork.loads.jobs import read_text_extract, sync_task_text
from mendwork.loads.previews import EQUIPMENT_STAGING, equipment_change_set
from mendwork.loads.upkeep import backfill_history, refresh_milestones
from mendwork.loads.validation import (
    QUARANTINE_TABLE,
    TYPED_TABLE,
    MalformedValuesError,
    validate_equipment_types,
)
from mendwork.sources.extracts import write_extract
from mendwork.sources.parquet import open_folder_store
from tests.support import day, collect_sorted, table, write_tables

MARK = day(10)


def make_equipment(code, updated_at, description=None, path="900000.1"):
    return {
        "equi_cd_equipamento": code,
        "loin_nm_local_instalacao": path,
        "equi_tx_descricao": description,
        "equi_df_atualizacao_ods": updated_at,
    }


def make_status_change(key, sequence_number, updated_at, status_code="PH"):
    return {
        "hiso_cd_objeto": key,
        "hiso_qn_modificacao_status": sequence_number,
        "hiso_tx_breve_status": status_code,
        "hiso_dt_modificacao_status": updated_at,
        "hiso_df_atualizacao_ods": updated_at,
    }


@pytest.fixture
def store(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        equipment_source=[
            make_equipment("moved", day(11), "superseded"),
            make_equipment("moved", day(12), None, "900001.1"),
            make_equipment("new", day(11), "d'água"),
            make_equipment("on the mark", MARK),
            make_equipment("elsewhere", day(20), path="900024.1"),
            make_equipment(None, day(30)),
            make_equipment(None, day(31)),
        ],
        equipment_target=[
            make_equipment("moved", day(1), "old"),
            make_equipment("deleted", day(1), "old"),
        ],
        location_source=[{LOCATIONS.key: "900000.1", LOCATIONS.change_time: day(13)}],
        notifications=[
            {"nota": "N1", "tipo_nota": "ZR", "local_instalacao": "900000.1"},
            {"nota": "N2", "tipo_nota": "Z1", "local_instalacao": "900000.1"},
        ],
        tasks=[
            {"numero_nota": "N1", "numero_objeto": "T 1"},
            {"numero_nota": "N2", "numero_objeto": "T2"},
        ],
        status_history=[
            make_status_change("T1", 1, day(9)),
            make_status_change("T1 ", 2, MARK),
            make_status_change("T1", None, day(14)),
            make_status_change("T1", None, day(14)),
            make_status_change("T2", 1, day(15)),
        ],
        task_text=[{TEXT.key: " T1", TEXT.change_time: ts} for ts in (MARK, day(16))],
        sync_control=[
            {"nome_tabela": name, "ultima_atualizacao": MARK, "usuario": "earlier"}
            for name in ("OTHER", EQUIPMENT.name, HISTORY.name, TEXT.name)
        ],
    )
    return open_folder_store(spark, data_dir)


def read_table_rows(store, table_name, *columns):
    return collect_sorted(store.table(table_name).read(), *columns)


def test_watermark_never_decreases(store):
    control = ControlTable(store)
    control.advance({EQUIPMENT.name: day(9), HISTORY.name: None})
    assert set(control.marks().values()) == {MARK}


def test_preview_writes_updates_only_to_staging_table(spark, store, tmp_path):
    equipment_change_set(spark, store.data_dir, store.output_dir)
    assert read_table_rows(store, EQUIPMENT_STAGING, EQUIPMENT.key) == [("moved",)] * 2
    assert [folder.stem for folder in tmp_path.glob("*.writes")] == [EQUIPMENT_STAGING]


def test_backfill_is_idempotent_and_preserves_watermark(spark, store):
    def backfill():
        appended_df = backfill_history(spark, store.data_dir, store.output_dir)
        return collect_sorted(appended_df, HISTORY.change_time)

    assert (backfill(), backfill()) == ([(day(9),)], [])
    assert read_table_rows(store, HISTORY.target, HISTORY.change_time) == [(day(9),)]
    assert ControlTable(store).mark(HISTORY.name) == MARK


def test_milestone_refresh_uses_independent_watermark(spark, store):
    def refresh():
        milestones_df = refresh_milestones(spark, store.data_dir, store.output_dir)
        return collect_sorted(milestones_df, "object_key", "ph", "refresh_action")

    assert refresh() == [("T1", day(14), "update"), ("T2", day(15), "insert")]
    store.table(HISTORY.source).append(
        table(spark, HISTORY.source, [make_status_change("T2", 2, day(17))])
    )
    ControlTable(store).advance({HISTORY.name: day(20)})
    assert refresh() == [("T1", day(14), "keep"), ("T2", day(17), "update")]


def test_strict_validation_writes_quarantine_before_raising(spark, tmp_path):
    rows = [{"equi_an_construcao": year} for year in ("2004", "2004.0")]
    store = open_folder_store(spark, write_tables(tmp_path, equipment_source=rows))
    with pytest.raises(MalformedValuesError):
        validate_equipment_types(spark, store.data_dir, store.output_dir, strict=True)
    assert read_table_rows(store, QUARANTINE_TABLE, "equi_an_construcao") == [
        ("2004.0",)
    ]
    assert not store.table(TYPED_TABLE).exists()


def test_watermark_advances_only_past_loaded_rows(spark, store):
    control_df = control_after_text_load(spark, store.data_dir, store.output_dir)
    assert (TEXT.name, day(16), "mendwork") in collect_sorted(control_df)
    loaded_df = sync_task_text(spark, store.data_dir, store.output_dir)
    assert collect_sorted(loaded_df, TEXT.change_time) == [(day(16),)]


def test_audit_columns_use_current_time_and_user_unless_overridden(spark, tmp_path):
    def get_current_time_and_user():
        return spark.sql("SELECT localtimestamp(), current_user()").first()

    data_dir = write_tables(tmp_path, location_target=[{LOCATIONS.key: "900000.1"}])
    audit_columns = ("ultima_atualizacao", "usuario")
    before = get_current_time_and_user()
    (audit_values,) = collect_sorted(
        locations_with_audit_columns(spark, data_dir), *audit_columns
    )
    assert (
        before <= audit_values <= get_current_time_and_user()
        and audit_values[1] == before[1]
    )
    overridden_df = locations_with_audit_columns(spark, data_dir, day(1), "ana")
    assert collect_sorted(overridden_df, LOCATIONS.key, *audit_columns) == [
        ("900000.1", day(1), "ana")
    ]


def test_read_text_extract_matches_target_table_format(spark, tmp_path):
    lines = [{TEXT.key: "007", "telo_qn_linha": 1, "telo_tx_linha": ' "a"\n'}, {}]
    write_extract(table(spark, TEXT.source, lines), str(tmp_path / "extract"))
    extract_df = read_text_extract(spark, str(tmp_path / "extract"))
    expected = [("", None, "", None), ("007", 1, ' "a"\n', None)]
    assert (
        collect_sorted(
            extract_df, TEXT.key, "telo_qn_linha", "telo_tx_linha", TEXT.change_time
        )
        == expected
    )

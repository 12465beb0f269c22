import pytest

from mendwork.catalog import JOBS, STREAMS
from mendwork.cli import main
from mendwork.sources.parquet import open_folder_store, read_table
from tests.support import day, collect_sorted, write_rows, write_tables

LOCATIONS = [
    {"loin_nm_local_instalacao": path, "loin_df_atualizacao_ods": day(1)}
    for path in ("AAAAAA.1", "900000.1")
]


def test_list_prints_every_job_with_its_description(capsys):
    main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == 2 * (len(JOBS) + len(STREAMS))


def test_single_load_filters_by_site(spark, tmp_path):
    source = write_tables(tmp_path / "in", location_source=LOCATIONS)
    target = str(tmp_path / "out")
    dir_args = ["--source", source, "--target", target]
    main(["load", "--only", "locations", "--sites", "AAAAAA", *dir_args])
    assert [
        row[0] for row in collect_sorted(read_table(spark, target, "location_target"))
    ] == ["AAAAAA.1"]


def test_load_uses_custom_watermark_name(spark, tmp_path):
    control_rows = [{"nome_tabela": "PLACES", "ultima_atualizacao": day(2)}]
    data_dir = write_tables(
        tmp_path, location_source=LOCATIONS, sync_control=control_rows
    )
    dir_args = ["--source", data_dir, "--target", data_dir]
    main(["load", "--only", "locations", "--locations-mark", "PLACES", *dir_args])
    assert collect_sorted(read_table(spark, data_dir, "location_target")) == []


def test_load_writes_to_jdbc_target_from_config_file(spark, tmp_path):
    url = f"jdbc:derby:memory:{tmp_path.name};create=true"
    config_path = tmp_path / "copy.toml"
    config_path.write_text(
        f'url = "{url}"\n[table_names]\nlocation_target = "plant.places"\n'
    )
    source = write_tables(tmp_path / "in", location_source=LOCATIONS)
    main(
        [
            "load",
            "--only",
            "locations",
            "--source",
            source,
            "--target",
            str(config_path),
        ]
    )
    assert [row[0] for row in spark.read.jdbc(url, "plant.places").collect()] == [
        "900000.1"
    ]


def test_run_saves_report_for_as_of_date(spark, tmp_path):
    orders = [{"ordem": str(n), "data_base_fim": day(n)} for n in (1, 2, 3)]
    data_dir = write_tables(tmp_path / "in", work_orders=orders)
    output_dir = str(tmp_path / "out")
    dir_args = ["--data", data_dir, "--save", output_dir]
    main(["run", "order_schedule_adherence", "--as-of", "2024-01-03", *dir_args])
    assert collect_sorted(spark.read.parquet(output_dir), "unfinished") == [(2,)]


def test_run_rejects_unsupported_job_setting(empty_data):
    with pytest.raises(SystemExit, match="no setting as_of"):
        main(["run", "view_operations", "--data", empty_data, "--as-of", "2024-01-03"])


def test_sql_queries_registered_views(spark, empty_data, capsys):
    main(["sql", "SELECT count(*) AS task_rows FROM view_tasks", "--data", empty_data])
    assert "task_rows" in capsys.readouterr().out


def test_stream_processes_available_data_and_stops(spark, empty_data, tmp_path, capsys):
    write_rows(
        tmp_path / "location_source" / "first.parquet", "location_source", LOCATIONS
    )
    dir_args = [
        "--data",
        empty_data,
        "--landing",
        str(tmp_path),
        "--store",
        str(tmp_path / "out"),
    ]
    main(["stream", "streamed_locations", *dir_args])
    assert "900000.1" in capsys.readouterr().out


def test_compact_preserves_rows_and_prints_old_paths(spark, tmp_path, capsys):
    table = open_folder_store(spark, str(tmp_path)).table("log")
    table.append(spark.range(1))
    table.append(spark.range(1, 2))
    old_paths = table.paths()
    main(["compact", "log", "--data", str(tmp_path)])
    assert capsys.readouterr().out.split() == old_paths
    assert (collect_sorted(table.read()), len(table.read().inputFiles())) == (
        [(0,), (1,)],
        1,
    )

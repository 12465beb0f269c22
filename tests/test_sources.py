from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace
from uuid import uuid4

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mendwork.loads.definitions import HISTORY
from mendwork.loads.upkeep import repair_history_target
from mendwork.operators.changes import changed_after
from mendwork.operators.columns import SchemaMismatchError
from mendwork.sources.extracts import read_extract, write_extract
from mendwork.sources.jdbc import Database
from mendwork.sources.metastore import CatalogDatabase
from mendwork.sources.parquet import SitePartitionedTable, open_folder_store
from mendwork.sources.scratch import (
    CHECKPOINT_SETTING,
    IterationCheckpoint,
    create_scratch_folder,
    temporary_copy,
)
from tests.support import (
    day,
    make_df,
    sort_rows,
    collect_sorted,
    session_settings,
    write_tables,
)

SPARK_EXCEPTIONS = (PySparkException, Py4JJavaError)


@pytest.fixture
def database(spark):
    return Database(spark, f"jdbc:derby:memory:{uuid4().hex};create=true")


@pytest.fixture
def parquet(spark, tmp_path):
    return open_folder_store(spark, str(tmp_path))


@pytest.fixture
def catalog(spark, tmp_path):
    store = CatalogDatabase(spark, f"plant_{uuid4().hex}")
    store.create(str(tmp_path / "d'água e sal"))
    return store


@pytest.fixture(params=["parquet", "database", "catalog"])
def stored(request):
    return request.getfixturevalue(request.param).table("t")


def test_table_supports_create_append_merge_and_replace(spark, stored):
    assert not stored.exists()
    initial_rows = [("a", "old", "x"), ("a", "old", "y"), ("a ", "old", "z")]
    stored.create(
        make_df(spark, "code string, name string, remark string", initial_rows),
        ["code"],
    )
    assert (
        stored.append(make_df(spark, "name string, code string", [("d'água", "b")]))
        == 1
    )

    updates_df, inserts_df = (
        make_df(spark, "code string, name string", [(key, None)]) for key in "ac"
    )
    stored.merge(["code"], updates_df, inserts_df)
    assert collect_sorted(stored.read()) == [
        ("a", None, "x"),
        ("a", None, "y"),
        ("a ", "old", "z"),
        ("b", "d'água", None),
        ("c", None, None),
    ]
    assert stored.replace(stored.read().filter("code = 'b'")) == 1
    assert collect_sorted(stored.read()) == [("b", "d'água", None)]


def test_merge_can_preserve_newer_rows_and_returns_updated_count(spark, stored):
    schema = "code string, at timestamp_ntz, name string"
    timestamps_by_code = {"a": [None, day(1), day(2), day(3)], "b": [None, day(1)]}
    initial_rows = [
        (code, ts, "old")
        for code in timestamps_by_code
        for ts in timestamps_by_code[code]
    ]
    stored.create(make_df(spark, schema, initial_rows), ["code"])
    updates_df = make_df(spark, schema, [("a", day(2), "new"), ("b", None, "new")])
    assert (
        stored.merge(
            ["code"], updates_df, make_df(spark, schema, []), keep_later_by="at"
        )
        == 4
    )
    assert collect_sorted(stored.read()) == [
        *[("a", day(2), "new")] * 3,
        ("a", day(3), "old"),
        ("b", None, "new"),
        ("b", day(1), "old"),
    ]


def test_merge_writes_long_value_to_all_matching_rows(spark, stored):
    schema = "code string, name string"
    long_text = "é\N{WRENCH}" * 40_000
    stored.create(make_df(spark, schema, [("a", "old")] * 2), ["code"])
    stored.merge(
        ["code"], make_df(spark, schema, [("a", long_text)]), make_df(spark, schema, [])
    )
    assert collect_sorted(stored.read()) == [("a", long_text)] * 2


def test_failed_write_leaves_table_unchanged(spark, stored):
    stored.append(spark.range(2))
    failing_df = spark.range(0, 8, numPartitions=4).filter(
        F.assert_true(F.col("id") < 7).isNull()
    )
    for write in (stored.append, stored.replace):
        with pytest.raises(SPARK_EXCEPTIONS):
            write(failing_df)
    with pytest.raises(SchemaMismatchError):
        stored.append(spark.range(1).toDF("other"))
    stored.append(spark.range(2, 3))
    assert collect_sorted(stored.read()) == [(0,), (1,), (2,)]


def test_jdbc_merge_is_atomic_and_drops_staging_tables(spark, database):
    database.execute(
        "CREATE TABLE stock (code VARCHAR(9), amount BIGINT CHECK (amount >= 0))",
        "INSERT INTO stock VALUES ('a', 1)",
        "CREATE TABLE stock_staged_updates (left_by_a_crash INT)",
    )
    updates_df = make_df(spark, "code string, amount long", [("a", 2)])
    inserts_df = make_df(spark, "code string, amount long", [("b", -1)])
    with pytest.raises(Py4JJavaError, match="check constraint"):
        database.table("stock").merge(["code"], updates_df, inserts_df)
    assert collect_sorted(database.table("stock").read()) == [("a", 1)]
    assert not any(
        database.has_table(f"stock_staged_{suffix}")
        for suffix in ("updates", "inserts")
    )


def test_jdbc_read_partitions_by_site_and_pushes_down_watermark(spark, database):
    rows = [
        ("S1.a", day(1)),
        ("S1.b", day(3)),
        ("S2.c", day(3)),
        ("S3.d", day(3)),
        (None, day(3)),
    ]
    table = database.table("places")
    table.append(make_df(spark, "path string, changed timestamp_ntz", rows))
    changed_df = changed_after(
        table.read_sites("path", ["S1", "S2", "S2"]), "changed", day(2)
    )
    assert collect_sorted(changed_df, "path") == [("S1.b",), ("S2.c",)]
    plan = changed_df._jdf.queryExecution().executedPlan().toString()
    assert "numPartitions=2" in plan and "*GreaterThan(changed" in plan
    with pytest.raises(ValueError):
        table.read_sites("path", ["S1' OR '1"])


@pytest.mark.parametrize(
    ("spread_from", "tasks"), [(None, 8), (day(17), 8), (day(99), 1)]
)
def test_jdbc_read_partitions_by_change_time_range(spark, database, spread_from, tasks):
    rows = [(None,), *((day(n),) for n in range(1, 34))]
    database.table("log").append(make_df(spark, "changed_ods timestamp_ntz", rows))
    result_df = database.table("log").read(spread_from)
    assert collect_sorted(result_df) == rows
    assert len(set(collect_sorted(result_df.select(F.spark_partition_id())))) == tasks


def test_jdbc_read_partitions_large_site_up_to_max_connections(spark, database):
    rows = [("S1.a", day(n)) for n in range(1, 31)]
    table = replace(database, max_connections=3).table("places")
    table.append(
        make_df(spark, "path string, changed_ods timestamp_ntz", [*rows, ("X", day(1))])
    )
    result_df = table.read_sites("path", [f"S{n}" for n in range(9)])
    assert collect_sorted(result_df) == rows
    assert len(set(collect_sorted(result_df.select(F.spark_partition_id())))) == 3


def test_jdbc_string_key_type_is_configurable(spark, database):
    type_overrides = {"key_type": "VARCHAR(5000)", "comparison_type": "VARCHAR(5001)"}
    table = replace(database, **type_overrides).table("t")
    schema = "code string, name string"
    table.create(make_df(spark, schema, [("k" * 3000, "old")]), ["code"])
    table.merge(
        ["code"],
        make_df(spark, schema, [("k" * 3000, "new")]),
        make_df(spark, schema, []),
    )
    assert collect_sorted(table.read()) == [("k" * 3000, "new")]


@pytest.mark.parametrize("rewrite", ["compact", "repair"])
def test_rewritten_history_is_range_partitioned_by_change_time(
    spark, tmp_path, rewrite
):
    timestamps = [day(n % 100 if n % 3 == 0 else 50) for n in range(3000)]
    rows = [
        {"hiso_cd_objeto": str(n), HISTORY.change_time: ts}
        for n, ts in enumerate(timestamps)
    ]
    data_dir = write_tables(tmp_path, history_target=rows)
    table = open_folder_store(spark, data_dir).table(HISTORY.target)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        if rewrite == "compact":
            table.compact()
        else:
            repair_history_target(spark, data_dir, data_dir)
    agg_exprs = F.min(HISTORY.change_time), F.max(HISTORY.change_time), F.count("*")
    file_stats_df = (
        table.read()
        .groupBy(F.input_file_name().alias("file"))
        .agg(*agg_exprs)
        .drop("file")
    )
    min_times, max_times, row_counts = zip(*collect_sorted(file_stats_df))
    assert all(end <= start for end, start in zip(max_times, min_times[1:]))
    assert sum(row_counts) == len(rows) and max(row_counts) < len(rows) / 4


def test_obsolete_paths_are_listed_but_not_deleted(spark, tmp_path):
    table = open_folder_store(spark, str(tmp_path)).table("t")
    table.replace(spark.range(1))
    snapshot_df = table.read()
    table.replace(spark.range(2))
    assert table.append(spark.range(0)) == 0
    assert [Path(path).name for path in table.paths()] == ["00000002-replace"]
    assert [Path(path).name for path in table.obsolete_paths()] == ["00000001-replace"]
    assert collect_sorted(snapshot_df) == [(0,)]


def test_replace_site_preserves_other_partitions(spark, tmp_path):
    other_site_rows = [("007", 1), (" 9/%*", 1), ("", 1), (None, 1)]
    report_df = make_df(
        spark,
        "site string, value int",
        [*other_site_rows, ("900000", 1), ("900001", 1)],
    )
    table = SitePartitionedTable(spark, str(tmp_path), "site")
    table.replace(report_df)
    original_path = table.site_paths()["007"]

    updated_df = make_df(spark, "site string, value int", [("900000", 2), ("007", 2)])
    table.replace_site(updated_df, "900000")
    table.replace_site(updated_df, "900001")
    assert collect_sorted(table.read(report_df.schema)) == sort_rows(
        [*other_site_rows, ("900000", 2)]
    )
    assert table.site_paths()["007"] == original_path


class TestExtracts:
    COLUMNS = "text string, line long, at timestamp_ntz"

    def test_round_trip_preserves_all_values(self, spark, tmp_path):
        # Synthetic strings that exercise CSV quoting and escaping edge cases.
        texts = ["007", " a ", "\t", '"', '""', '\\"', "a\\", "a,b", "#x"]
        texts += ["\n", "a\r\nb\r", "\0", "🔧"]
        rows = [
            (text, n, day(1.00000001))
            for n, text in enumerate([*texts, "x" * 2_000_000])
        ]
        rows += [(None, None, None)] * 2
        input_df = make_df(spark, self.COLUMNS, rows)
        write_extract(input_df, str(tmp_path / "out"))
        assert collect_sorted(
            read_extract(spark, str(tmp_path / "out"), input_df.schema)
        ) == sort_rows(rows)

    # These files are intentionally malformed.
    @pytest.mark.parametrize(
        "content",
        [
            "text,line,at\na,1.5,2024-01-01 00:00:00\n",
            "text,line,at\na,1,2024-02-30 00:00:00\n",
            "text,line,at\na,1\n",
            "text,line\na,1\n",
            "text,number,at\na,1,2024-01-01 00:00:00\n",
        ],
        ids=["number", "time", "short row", "missing column", "other column"],
    )
    def test_malformed_file_raises(self, spark, tmp_path, content):
        (tmp_path / "extract.csv").write_text(content)
        with pytest.raises(SPARK_EXCEPTIONS):
            read_extract(
                spark, str(tmp_path), StructType.fromDDL(self.COLUMNS)
            ).collect()


def test_temporary_copy_uses_checkpoint_dir_and_is_deleted_on_exit(spark):
    with temporary_copy(spark, spark.range(3)) as copy_df:
        assert copy_df.count() == 3
        file_path = Path(copy_df.inputFiles()[0].removeprefix("file:"))
        checkpoint_dir = (
            spark.conf.get(CHECKPOINT_SETTING, None)
            or spark.sparkContext.getCheckpointDir()
        )
        assert file_path.is_relative_to(checkpoint_dir.removeprefix("file:"))
    assert not file_path.exists()


def test_iteration_checkpoint_is_deleted_after_next_write(spark):
    checkpoint = IterationCheckpoint(spark)
    first_df = checkpoint.write(spark.range(3))
    file_path = Path(first_df.inputFiles()[0].removeprefix("file:"))
    assert (
        collect_sorted(checkpoint.write(first_df.filter("id > 1"))) == [(2,)]
        and not file_path.exists()
    )


def test_cluster_requires_shared_checkpoint_dir():
    fake_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        create_scratch_folder(SimpleNamespace(sparkContext=fake_context, conf={}))

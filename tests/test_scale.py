"""Physical plan tests that check the jobs scale to large, skewed data."""

import re
from datetime import timedelta
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from mendwork import schemas
from mendwork.audits.history import history_sequence_gaps
from mendwork.loads.definitions import EQUIPMENT, HISTORY
from mendwork.operators.changes import apply_updates, latest_per_key
from mendwork.operators.columns import align_by_name, create_empty_df, project
from mendwork.operators.hot_keys import apply_with_hot_key_isolation
from mendwork.operators.joins import hint_shuffle_hash_if_fits, pad_children, semi_join
from mendwork.operators.similarity import find_earliest_similar
from mendwork.plans.history import status_milestones
from mendwork.plans.stored_views import create_views
from mendwork.plans.views import NEEDED_COLUMNS, task_detail
from mendwork.reports import equipment, history, tasks, views
from mendwork.sources.metastore import CatalogDatabase
from mendwork.sources.parquet import open_folder_store
from mendwork.sources.scratch import materialize
from mendwork.streaming.activity import match_order_starts
from tests.support import day, make_df, collect_sorted, session_settings

ROWS = 60_000

# Lower Spark's thresholds so that small test tables are planned like large ones.
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.maxMetadataStringLength": "5000",
}


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with session_settings(spark, LARGE_SCALE_SETTINGS):
        yield


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame with rows ten seconds apart, half of them with key 0."""
    return spark.range(0, ROWS, numPartitions=8).selectExpr(
        "nullif(if(id % 2 = 0, 0, id), -1) AS key",
        "TIMESTAMP_NTZ '2024-01-01' + INTERVAL 10 SECONDS * id AS time",
        "xxhash64(id) AS value",
    )


def executed_plan(rows):
    return rows._jdf.queryExecution().executedPlan().toString()


def test_load_pushes_down_site_and_watermark_filters(spark, sample_data):
    store = open_folder_store(spark, sample_data)
    pushed_filters_re = re.compile(r"PushedFilters: \[(.*?)\]")
    for load, expected_filters in [
        (
            EQUIPMENT,
            ["StringStartsWith(loin_nm_local_instalacao", "GreaterThan(equi_df"],
        ),
        (HISTORY, ["StringStartsWith(local_instalacao", "GreaterThanOrEqual(hiso_df"]),
    ]:
        pushed_filters = " ".join(
            pushed_filters_re.findall(
                executed_plan(load.extract(store, day(1), ["900000", "900001"]))
            )
        )
        assert all(expected in pushed_filters for expected in expected_filters)


def test_task_due_dates_prunes_unused_columns(spark, sample_data):
    plan = executed_plan(tasks.task_due_dates(spark, sample_data))
    column_counts = [
        len(schema.split(","))
        for schema in re.findall(r"ReadSchema: struct<(.*?)>", plan)
    ]
    assert sorted(column_counts) == [2, 3, 4]


@pytest.mark.parametrize("view", [views.view_notifications, views.view_work_orders])
def test_single_table_views_do_not_shuffle(spark, sample_data, view):
    assert "Exchange" not in executed_plan(view(spark, sample_data))


@pytest.mark.parametrize(
    "job",
    [views.view_tasks, tasks.daily_task_backlog, equipment.breakdowns_after_repair],
)
def test_joins_avoid_cartesian_broadcast_single_partition_and_python_nodes(
    spark, sample_data, job
):
    plan = executed_plan(job(spark, sample_data))
    assert not re.search("Cartesian|Broadcast|SinglePartition|Python", plan)


def test_similarity_search_does_not_broadcast_small_inputs(spark, monkeypatch):
    plans = []

    def materialize_spy(rows):
        plans.append(executed_plan(rows))
        return materialize(rows)

    monkeypatch.setattr("mendwork.operators.similarity.materialize", materialize_spy)
    rows = [(n, "pump", day(n), ["seal", "is", "leaking"]) for n in (1, 2, 3)]
    reports_df = make_df(
        spark, "id long, group string, time timestamp_ntz, words array<string>", rows
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        matches_df = find_earliest_similar(
            materialize(reports_df), timedelta(days=7), Fraction(7, 10)
        )
        assert collect_sorted(matches_df) == [(2, 1, 1.0), (3, 1, 1.0)]
    assert "Broadcast" not in "".join([*plans, executed_plan(matches_df)])


def lookup_then_distinct(rows):
    return semi_join(rows, rows, ["key"]).distinct()


def keyed_update(rows):
    return apply_updates(rows, latest_per_key(rows, ["key"], "time"), ["key"])


def parents_with_children(rows):
    parents_df = rows.sparkSession.range(1000).toDF("key")
    return parents_df.join(pad_children(rows, parents_df, ["key"]), "key")


def starts_of_a_hot_order(rows):
    notifications_df = rows.selectExpr("value AS nota", "key AS ordem", "time")
    starts_df = notifications_df.filter(
        "ordem > 0 OR time = TIMESTAMP_NTZ '2024-01-07'"
    )
    return match_order_starts(notifications_df, starts_df, timedelta(days=30))


@pytest.mark.parametrize(
    "join",
    [lookup_then_distinct, keyed_update, parents_with_children, starts_of_a_hot_order],
)
def test_hot_key_triggers_skew_join(skewed, join):
    joined_df = join(skewed)
    joined_df.toArrow()
    assert "skew=true" in executed_plan(joined_df)


def test_history_is_hash_joined_to_tasks_without_sorting(spark, awkward_data):
    plan = executed_plan(
        HISTORY.extract(open_folder_store(spark, awkward_data), None, ["900000"])
    )
    assert re.search(r"ShuffledHashJoin \[rtrim\(hiso_cd_objeto.*BuildRight", plan)
    assert not re.search(r"Sort \[.*hiso_", plan)


@pytest.mark.parametrize(
    ("row_count", "method"), [(1000, "ShuffledHash"), (10**9, "SortMerge")]
)
def test_join_strategy_depends_on_lookup_size_and_handles_skew(
    skewed, row_count, method
):
    lookup_df = skewed.sparkSession.range(1000).toDF("key")
    joined_df = skewed.join(hint_shuffle_hash_if_fits(lookup_df, row_count), "key")
    assert joined_df.toArrow().num_rows == ROWS / 2 + 500
    assert f"{method}Join(skew=true)" in executed_plan(joined_df)


def test_detail_view_shuffles_wide_task_rows_twice(spark, sample_data):
    def count_shuffles(plan, column):
        children = [plan.children().apply(n) for n in range(plan.children().size())]
        shuffles_column = (
            plan.nodeName() == "Exchange" and column in plan.output().toString()
        )
        return shuffles_column + sum(
            count_shuffles(child, column) for child in children
        )

    adaptive_plan = (
        views.view_task_detail(spark, sample_data)._jdf.queryExecution().executedPlan()
    )
    assert count_shuffles(adaptive_plan.executedPlan(), "texto_breve_medida") == 2


def detail_as_dataframe(tables, folder):
    *input_dfs, status_history_df = tables.values()
    return task_detail(*input_dfs, status_milestones(status_history_df))


def detail_from_catalog(tables, folder):
    catalog = CatalogDatabase(tables["tasks"].sparkSession, "skewed_plant")
    catalog.create(folder)
    for name in NEEDED_COLUMNS:
        catalog.table(name).replace(
            tables.get(name, create_empty_df(catalog.spark, schemas.TABLES[name]))
        )
    create_views(catalog, "task_text", "status_history")
    return catalog.table("view_task_detail").read()


@pytest.mark.parametrize("view", [detail_as_dataframe, detail_from_catalog])
def test_detail_view_uses_skew_joins_for_hot_notification_and_task_keys(
    spark, skewed, tmp_path, view
):
    def make_table_entry(name, rows, **columns):
        return name, align_by_name(project(rows, **columns), schemas.TABLES[name])

    ids_df = spark.range(0, ROWS, numPartitions=8)
    parent_key = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id"))
    tables = [
        make_table_entry("notifications", ids_df, nota="id", tipo_nota=F.lit("ZR")),
        make_table_entry(
            "tasks",
            ids_df,
            numero_objeto="id",
            numero_nota=parent_key,
            numero_medida=F.uuid(),
        ),
        make_table_entry(
            "task_text", skewed, telo_cd_objeto="key", telo_tx_linha="value"
        ),
        make_table_entry(
            "status_history",
            ids_df,
            hiso_cd_objeto="id",
            hiso_tx_breve_status=F.lit("PH"),
        ),
    ]
    detail_df = view(dict(tables), str(tmp_path))
    extra_text_lines = notifications_without_tasks = ROWS / 2 - 1
    assert (
        detail_df.toArrow().num_rows
        == ROWS + extra_text_lines + notifications_without_tasks
    )
    skew_join_keys = re.findall(
        r"Join\(skew=true\) \[(\w+)#.*Inner", executed_plan(detail_df)
    )
    assert {"nota_nota", "object_key"} <= set(skew_join_keys)


@pytest.mark.parametrize("known", [None, [0]])
def test_hot_key_isolation_slices_only_hot_keys(skewed, known):
    def add_sliced_flag(df, sliced):
        return df.withColumn("sliced", F.lit(sliced))

    flagged_df = apply_with_hot_key_isolation(skewed, ["key"], add_sliced_flag, known)
    grouped = flagged_df.groupBy(F.col("key") == 0, "sliced")
    assert collect_sorted(grouped.count()) == [
        (False, False, ROWS / 2),
        (True, True, ROWS / 2),
    ]


@pytest.mark.parametrize("known", [None, [0]])
def test_partition_size_stays_bounded_as_row_count_grows(spark, known):
    def select_partition_id(df, sliced):
        return df.select(F.spark_partition_id().alias("task"))

    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        for row_count in (1_000_000, 4_000_000):
            partition_ids_df = apply_with_hot_key_isolation(
                spark.range(row_count), ["id"], select_partition_id, known
            )
            partition_sizes = [
                size
                for _, size in collect_sorted(partition_ids_df.groupBy("task").count())
            ]
            assert sum(partition_sizes) == row_count and max(partition_sizes) < 300_000


@pytest.mark.parametrize("job", [history.status_periods, history_sequence_gaps])
def test_history_without_hot_keys_is_shuffled_once(spark, awkward_data, job):
    assert executed_plan(job(spark, awkward_data)).count("Exchange") == 1


def test_status_periods_bounds_partition_size_for_large_history(spark, tmp_path):
    changes_df = project(
        spark.range(700_000),
        hiso_cd_objeto="id",
        hiso_tx_breve_status=F.lit("PH"),
        hiso_dt_modificacao_status=F.lit("2024-01-01"),
    )
    align_by_name(changes_df, schemas.STATUS_HISTORY).write.parquet(
        f"{tmp_path}/status_history.parquet"
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        periods_df = history.status_periods(spark, str(tmp_path))
        partition_sizes = [
            size
            for _, size in collect_sorted(
                periods_df.groupBy(F.spark_partition_id()).count()
            )
        ]
    assert sum(partition_sizes) == 700_000 and max(partition_sizes) < 300_000

"""Tests comparing the generic operators to pure Python reference implementations."""

import random
import statistics
from datetime import timedelta
from fractions import Fraction
from itertools import groupby
from string import ascii_lowercase

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType

from mendwork.operators.changes import classify_changes, incremental_append, upsert
from mendwork.operators.columns import (
    SchemaMismatchError,
    align_by_name,
    align_by_position,
    cast_to_schema,
)
from mendwork.operators.graphs import (
    connected_components,
    descendant_totals,
    find_roots,
)
from mendwork.operators.medians import exact_median
from mendwork.operators.similarity import find_earliest_similar
from mendwork.sources.scratch import materialize
from tests.support import day, make_df, sort_rows, collect_sorted, session_settings

SERIES_SCHEMA = "key string, time timestamp_ntz, value long"


def make_series(seed, values):
    """Generate a sorted time series per key, covering dense, sparse and hour-boundary rows."""
    rng = random.Random(seed)
    row_counts = {"busy": 400, "sparse": 25, "single": 1, None: 60}
    return {
        key: [
            (day(1) + timedelta(minutes=5 * step), rng.choice(values))
            for step in sorted(rng.sample(range(900), count))
        ]
        for key, count in row_counts.items()
    }


def flatten_series(series_by_key):
    return [
        (key, *row) for key, rows in series_by_key.items() for row in reversed(rows)
    ]


def test_exact_median(spark):
    rng = random.Random(8)
    groups = {
        str(size): [rng.randint(-20, 20) / 4 for _ in range(size)]
        for size in range(1, 30)
    }
    groups |= {None: [1.0, 100.0], "equal": [2.5] * 6}
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    result_df = exact_median(
        make_df(spark, "key string, value double", rows), ["key"], "value", 1.0
    )
    assert collect_sorted(result_df) == sort_rows(
        (k, len(v), statistics.median(v)) for k, v in groups.items()
    )


@pytest.fixture(scope="module")
def parents():
    """Return a node-to-parent mapping.

    It contains a deep chain, a wide tree whose root has a missing parent, and cycles of
    length 1, 2 and 21, some with descendants outside the cycle.
    """
    rng = random.Random(9)
    edges = {n: n - 1 for n in range(1, 70)} | {
        0: None,
        100: 999,
        200: 200,
        201: 202,
        202: 201,
    }
    edges |= {n: rng.randrange(100, n) for n in range(101, 140)}
    edges |= {300 + n: 300 + (n + 8) % 21 for n in range(21)}
    return edges | {400: 200, 401: 305, 402: 401, 403: 401, 404: 311, 500: None}


def ancestor_path(parents, node):
    path = [node]
    while parents[path[-1]] in parents and parents[path[-1]] not in path:
        path.append(parents[path[-1]])
    return path


def test_find_roots(spark, parents):
    def get_expected_root(node):
        path = ancestor_path(parents, node)
        last_parent = parents[path[-1]]
        return (
            (None, None, None)
            if last_parent in parents
            else (path[-1], len(path) - 1, last_parent)
        )

    result_df = find_roots(make_df(spark, "node long, parent long", parents.items()))
    assert collect_sorted(result_df) == sort_rows(
        (node, *get_expected_root(node)) for node in parents
    )


def test_descendant_totals(spark, parents):
    weighted_rows = [(node, parent, node) for node, parent in parents.items()]
    nodes_df = make_df(spark, "node long, parent long, weight long", weighted_rows)
    expected = [
        (n, sum(m for m in parents if n in ancestor_path(parents, m))) for n in parents
    ]
    assert collect_sorted(
        descendant_totals(nodes_df, ["weight"]), "node", "weight"
    ) == sort_rows(expected)


def test_connected_components(spark):
    shuffled = random.Random(10).sample(range(60), 60)
    ascending = list(range(100, 140))
    star_edges = [(299, leaf) for leaf in range(200, 230)]
    edges = [
        *zip(shuffled, shuffled[1:]),
        *zip(ascending, ascending[1:]),
        *star_edges,
        *star_edges,
        (400, 400),
    ]
    expected = [(node, node // 100 * 100) for node in {*sum(edges, ())} if node % 100]
    components_df = connected_components(make_df(spark, "a long, b long", edges))
    assert collect_sorted(components_df) == sort_rows(expected)


@pytest.mark.parametrize(
    ("vocabulary", "threshold"),
    [(11, Fraction(7, 10)), (26, Fraction(7, 10)), (26, Fraction(1, 4))],
)
def test_find_earliest_similar_matches_brute_force(spark, vocabulary, threshold):
    rng = random.Random(11)
    lookback = timedelta(days=7)
    letters = ascii_lowercase[:vocabulary]
    rows = [
        (
            row_id,
            rng.choice("xxxy"),
            day(rng.randrange(40)),
            rng.sample(letters, row_id % vocabulary)
            + [f"own{row_id}"] * rng.randint(0, 1),
        )
        for row_id in range(400)
    ]
    expected = []
    for row_id, group, time, words in rows:
        candidates = sorted(
            (t, n, Fraction(len({*w} & {*words}), len({*w, *words})))
            for n, g, t, w in rows
            if g == group and w and time - lookback <= t and (t, n) < (time, row_id)
        )
        expected += [
            (row_id, n, float(jaccard))
            for _, n, jaccard in candidates
            if jaccard >= threshold
        ][:1]
    reports_df = make_df(
        spark, "id long, group string, time timestamp_ntz, words array<string>", rows
    )
    assert len(expected) > 50
    assert collect_sorted(
        find_earliest_similar(reports_df, lookback, threshold)
    ) == sort_rows(expected)


def test_near_duplicate_matching_avoids_quadratic_materialization(spark, monkeypatch):
    materialized_counts = []

    def materialize_and_count(df):
        materialized_df = materialize(df)
        materialized_counts[-1] += materialized_df.count()
        return materialized_df

    monkeypatch.setattr(
        "mendwork.operators.similarity.materialize", materialize_and_count
    )
    alarm_words = "alarme de pressao alta na bomba principal".split()
    for count in (500, 2000):
        # The first row shares signatures with the rest but falls below the similarity threshold.
        rows = [(-1, "pump", day(1), [*alarm_words, "x", "y", "z"])]
        rows += [
            (n, "pump", day(1 + n / 1000), [*alarm_words, f"tag{n // 2}"])
            for n in range(count)
        ]
        alarms_df = make_df(
            spark,
            "id long, group string, time timestamp_ntz, words array<string>",
            rows,
        )
        materialized_counts.append(0)
        matches_df = find_earliest_similar(
            alarms_df, timedelta(days=7), Fraction(7, 10)
        )
        assert collect_sorted(matches_df) == [
            (1, 0, 1.0),
            *((n, 0, 7 / 9) for n in range(2, count)),
        ]
    assert materialized_counts[1] <= 4.1 * materialized_counts[0]


class TestMerging:
    TARGET = "key string, time timestamp_ntz, value long, remark string"

    def test_upsert_updates_inserts_and_preserves_unmatched_rows(self, spark):
        target_rows = [
            ("both", day(5), 1, "a"),
            ("both", day(1), 1, "b"),
            ("old", day(1), 1, "c"),
        ]
        target_df = make_df(spark, self.TARGET, [*target_rows, (None, day(1), 1, "d")])
        source_rows = [("both", day(2), 7), ("both", day(3), None), ("both", None, 9)]
        source_rows += [(None, day(9), 9), ("new", day(1), None), ("new", day(1), 4)]
        source_df = make_df(spark, SERIES_SCHEMA, source_rows)
        unchanged = [(None, day(1), 1, "d"), ("old", day(1), 1, "c")]
        upserted = [("both", day(3), None, "b"), ("new", day(1), 4, None)]

        merged_df = upsert(target_df, source_df, ["key"], "time")
        assert collect_sorted(merged_df) == sort_rows(
            [*unchanged, *upserted, ("both", day(3), None, "a")]
        )
        only_newer_df = upsert(target_df, source_df, ["key"], "time", only_newer=True)
        assert collect_sorted(only_newer_df) == sort_rows(
            [*unchanged, *upserted, target_rows[0]]
        )

    def test_classify_changes_uses_composite_key(self, spark):
        target_df = make_df(spark, "a int, b int", [(1, 1), (1, 1), (1, None)])
        source_df = make_df(spark, "a int, b int", [(1, None), (1, 1), (1, 2)])
        actions = collect_sorted(classify_changes(source_df, target_df, ["a", "b"]))
        assert actions == [(1, None, "rejected"), (1, 1, "update"), (1, 2, "insert")]

    def test_incremental_append_skips_existing_rows_but_keeps_new_duplicates(
        self, spark
    ):
        existing = ("k", day(2), None)
        new = ("k", day(2), 1)
        target_df = make_df(spark, SERIES_SCHEMA, [existing])
        source_df = make_df(
            spark, SERIES_SCHEMA, [("k", day(1), 1), existing, new, new, ("k", None, 1)]
        )
        assert collect_sorted(
            incremental_append(target_df, source_df, "time", day(2))
        ) == [existing]
        inclusive_df = incremental_append(
            target_df, source_df, "time", day(2), inclusive=True
        )
        assert collect_sorted(inclusive_df) == [existing, new, new]


class TestSchemas:
    @pytest.fixture
    def schema(self, spark):
        return StructType.fromDDL("name string, line long")

    def test_cast_ignores_case_order_and_extra_columns(self, spark, schema):
        df = make_df(
            spark,
            "extra int, LINE string, Name string",
            [(0, "7", "a"), (0, None, None)],
        )
        assert collect_sorted(cast_to_schema(df, schema)) == [(None, None), ("a", 7)]

    def test_cast_raises_on_malformed_value_with_ansi_disabled(self, spark, schema):
        df = make_df(spark, "name string, line string", [("a", "seven")])
        with (
            session_settings(spark, {"spark.sql.ansi.enabled": "false"}),
            pytest.raises(PySparkException, match="malformed bigint in line: seven"),
        ):
            cast_to_schema(df, schema).collect()

    def test_schema_alignment(self, spark, schema):
        renamed_df = make_df(spark, "a string, b int", [("x", 1)])
        partial_df = make_df(spark, "line int", [(1,)])
        assert collect_sorted(
            align_by_position(renamed_df, schema), "name", "line"
        ) == [("x", 1)]
        assert collect_sorted(align_by_name(partial_df, schema)) == [(None, 1)]
        with pytest.raises(SchemaMismatchError):
            align_by_name(renamed_df, schema)
        with pytest.raises(SchemaMismatchError):
            align_by_position(partial_df, schema)

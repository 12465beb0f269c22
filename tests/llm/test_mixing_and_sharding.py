from collections import Counter

import pytest
from pyspark.sql import functions as F

from mendwork.llm.mixing import count_copies, measure_documents, mix_sources, plan_mixes
from mendwork.llm.sharding import assign_shards, assign_slots, write_shards
from tests.support import make_df, collect_sorted


def executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark):
    sizes = {"B": 10, "a": 70, "é": 400, "🔧": 0, None: 520}
    rows = [
        (n, "word " * size, source) for n, (source, size) in enumerate(sizes.items())
    ]
    measured = measure_documents(
        make_df(spark, "doc_id long, text string, source string", rows)
    )
    plan = plan_mixes(measured, budgets=[1, 9]).collect()
    base, capped = (
        {r.source: r.target for r in plan if r.budget == budget} for budget in (1, 9)
    )
    # Weights are 5, 2, 1, 5, 2. "B" and the empty source reach their caps first, followed by "a".
    assert base == pytest.approx(
        {"B": 30, "a": 210, "é": 760 / 3, "🔧": 0, None: 1520 / 3}
    )
    assert capped == {source: 3 * size for source, size in sizes.items()}


def test_samples_are_nested_and_within_half_a_document_of_target(spark):
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id",
        "repeat('word ', int(id % 7)) AS text",
        "if(id % 9 = 0, 'a', 'b') AS source",
    )
    measured = measure_documents(docs)
    budgets = [0.01, 0.2, 1.0]
    counts = count_copies(
        measured, plan_mixes(measured, {"a": 1, "b": 3}, budgets)
    ).toPandas()
    counts["taken"] = counts["size"] * counts.copies
    totals = counts.groupby(["budget", "source"]).agg(
        {"taken": "sum", "target": "first"}
    )
    assert len(totals) == 6 and (totals.taken - totals.target).abs().max() <= 3
    copies = counts.pivot(index="doc_id", columns="budget", values="copies")
    assert (copies[0.01] <= copies[0.2]).all() and (copies[0.2] <= copies[1.0]).all()


def test_mix_sources_upsamples_and_drops_whole_rows(spark):
    rows = [(1, "one two", None, "x"), (2, "three four five six", "unlisted", "y")]
    docs = make_df(
        spark, "doc_id long, text string, source string, copies string", rows
    )
    assert collect_sorted(mix_sources(docs, {None: 1})) == [rows[0]] * 3


def test_slots_are_evenly_distributed_across_shards():
    slot_counts = Counter(assign_slots(range(100))).values()
    assert len(slot_counts) == 100 and max(slot_counts) - min(slot_counts) == 1
    assert Counter(assign_slots([1, 2, 2], size=307)) == {1: 103, 2: 204}


def test_removing_a_shard_reassigns_few_other_slots():
    before = assign_slots(range(64))
    after = assign_slots(set(range(64)) - {17})
    reassigned = sum(old != new for old, new in zip(before, after) if old != 17)
    assert 17 not in after and reassigned < len(before) / 100


@pytest.mark.parametrize(
    ("shards", "size"), [([], 7), (range(8), 7), ([1], 9), ([1], 2**31 - 1)]
)
def test_assign_slots_rejects_invalid_shard_count_or_table_size(shards, size):
    with pytest.raises(ValueError):
        assign_slots(shards, size)


def test_duplicates_and_null_ids_are_sharded_evenly_without_a_shuffle(spark, tmp_path):
    has_id = F.col("id") % 2 == 0
    docs = spark.range(20_000).select(
        F.when(has_id, F.col("id")).alias("doc_id"),
        F.when(has_id, "a copy").otherwise(F.col("id").cast("string")).alias("text"),
    )
    sharded = assign_shards(docs, range(4), size=1009)
    assert "Exchange hash" not in executed_plan(sharded) and "RDD" not in executed_plan(
        sharded
    )
    write_shards(sharded, str(tmp_path / "shards"))
    sizes = collect_sorted(
        spark.read.parquet(str(tmp_path / "shards")).groupBy("shard").count()
    )
    assert sizes == [(shard, pytest.approx(5000, rel=0.05)) for shard in range(4)]

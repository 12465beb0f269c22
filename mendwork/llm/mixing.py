"""Weighted source mixing using deterministic hash-based sampling.

Each source contributes full epochs of its documents, then fills the rest of its target with
documents whose sample hash (`draw`) is below a threshold. The threshold comes from histograms of
word counts by hash. Only the boundary bucket is refined, so documents are never sorted. All budgets
use the same hashes, so a smaller mix is a subset of every larger one and runs are reproducible.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mendwork.functions.logic import first_match
from mendwork.llm.documents import (
    WORD_PATTERN,
    wrap_rows,
    broadcast_if_small,
    text_or_empty,
)
from mendwork.operators.columns import project
from mendwork.operators.joins import null_safe_join, union_all
from mendwork.sources.scratch import materialize, materialize_with_metrics

# Weights keyed by source, or a sequence cycled over the sources in code point order, nulls last.
Weights = Mapping[str | None, float] | Sequence[float]

DEFAULT_WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3

_SAMPLE_HASH_BITS = 60
_BUCKET_BITS = 10


def measure_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """Materialize each row's `doc_id`, `source`, `size` in words (0 for null text) and `draw`."""
    size = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")
    return materialize(
        project(
            docs, doc_id="doc_id", source="source", size=size, draw=_sample_hash(seed)
        )
    )


def plan_mixes(
    doc_stats: DataFrame,
    weights: Weights = DEFAULT_WEIGHTS,
    budgets: Sequence[float] = (1.0,),
    max_epochs: int = MAX_EPOCHS,
) -> DataFrame:
    """Compute `source_size`, `target`, full `passes` and `threshold` per `budget` and `source`.

    A budget is a multiple of the corpus size, allocated to sources by weight. Each target is capped
    at `max_epochs` times the source size, and the excess is redistributed to the other sources.
    Null is treated as a regular source. Sources that have no words or are missing from a weight
    mapping get a target of zero.
    """
    sizes = doc_stats.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = _with_weights(sizes, weights)
    targets = union_all(
        _allocate_targets(sources, budget, max_epochs) for budget in set(budgets)
    )
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    return _with_thresholds(targets.withColumn("passes", epochs), doc_stats)


def count_copies(df: DataFrame, plan: DataFrame) -> DataFrame:
    """Join the plan on `source` and use each row's `draw` to compute its number of `copies`."""
    extra_copy = (F.col("draw") < F.col("threshold")).cast("long")
    joined_df = null_safe_join(df, broadcast_if_small(plan, "source"), ["source"])
    return joined_df.withColumn("copies", F.col("passes") + extra_copy)


def mix_sources(
    docs: DataFrame,
    weights: Weights = DEFAULT_WEIGHTS,
    budget: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Resample rows according to `plan_mixes`, preserving all columns.

    Rows with the same ID and text, including nulls, share a hash and are sampled together. Each
    source deviates from its target by at most half the word count at the boundary hash. Rows with
    no words are sampled normally but use none of the budget.
    """
    plan = plan_mixes(measure_documents(docs, seed), weights, [budget], max_epochs)
    copies_df = count_copies(
        wrap_rows(docs, source=F.col("source"), draw=_sample_hash(seed)), plan
    )
    repeats = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    return copies_df.select("row", repeats).select("row.*")


def _sample_hash(seed: int) -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id", "text"), 64 - _SAMPLE_HASH_BITS
    )


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    """Add a `weight` column to the sources and materialize the result."""
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("weights must be given and none may be negative")
    if isinstance(weights, Mapping):
        cases = [
            (F.col("source").eqNullSafe(name), float(w)) for name, w in weights.items()
        ]
        return materialize(sources.withColumn("weight", first_match(cases, 0.0)))
    weight = F.lit([float(w) for w in values])[F.col("place") % len(values)]
    return materialize(
        _with_source_index(sources).select(
            "source", "source_size", weight.alias("weight")
        )
    )


def _with_source_index(sources: DataFrame) -> DataFrame:
    """Add the sort index `place`, using range partitioning to avoid a single-partition sort."""
    order = F.col("source").asc_nulls_last()
    partitioned_df = sources.repartitionByRange(order)
    ranges = materialize(partitioned_df.withColumn("part", F.spark_partition_id()))
    preceding_rows = F.sum("count").over(Window.orderBy("part")) - F.col("count")
    offsets = (
        ranges.groupBy("part").count().select("part", preceding_rows.alias("first"))
    )
    local_idx = F.row_number().over(Window.partitionBy("part").orderBy(order)) - 1
    return ranges.join(offsets, "part").withColumn("place", F.col("first") + local_idx)


def _allocate_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Allocate the budget by weight, redistributing the excess from capped sources."""
    limit = (F.col("source_size") * max_epochs).cast("double")
    words_per_weight = 0.0
    while True:
        capped = limit <= F.col("weight") * words_per_weight
        remaining = F.sum("source_size") * float(budget) - F.sum(
            F.when(capped, limit).otherwise(0.0)
        )
        updated = sources.agg(
            F.try_divide(remaining, F.sum(F.when(~capped, F.col("weight"))))
        ).first()[0]
        if updated is None or updated <= words_per_weight:
            break
        words_per_weight = updated
    return project(
        sources,
        budget=F.lit(float(budget)),
        source="source",
        source_size="source_size",
        target=F.least(limit, F.col("weight") * words_per_weight),
    )


def _with_thresholds(targets: DataFrame, doc_stats: DataFrame) -> DataFrame:
    """Add a `threshold` by refining each target's boundary bucket down to a single hash.

    That hash is included unless doing so would move the word count further from the target.
    """
    remaining = F.col("target") - F.col("passes") * F.col("source_size")
    resolved = [
        targets.filter(remaining <= 0).withColumn("threshold", F.lit(0).cast("long"))
    ]
    searches = targets.filter(remaining > 0).withColumns(
        {"wanted": remaining, "prefix": F.lit(0)}
    )
    is_unresolved = F.col("least") < F.col("greatest")
    threshold = F.col("least") + (2 * F.col("wanted") >= F.col("words")).cast("long")
    for shift in range(_SAMPLE_HASH_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        boundaries, metrics = materialize_with_metrics(
            _find_boundary_buckets(searches, doc_stats, shift),
            open=F.count_if(is_unresolved),
        )
        resolved.append(
            boundaries.filter(~is_unresolved).withColumn("threshold", threshold)
        )
        if not metrics["open"]:
            break
        searches = boundaries.filter(is_unresolved).select(*searches.columns)
    return union_all(df.select(*targets.columns, "threshold") for df in resolved)


def _find_boundary_buckets(
    searches: DataFrame, doc_stats: DataFrame, shift: int
) -> DataFrame:
    """Find the hash bucket under each `prefix` where the cumulative word count reaches `wanted`."""
    join_keys = ["source", "prefix"]
    searches = broadcast_if_small(searches, "source")
    hashes_df = doc_stats.withColumn(
        "prefix", F.shiftright("draw", shift + _BUCKET_BITS)
    )
    histogram = (
        null_safe_join(hashes_df.filter(F.col("size") > 0), searches, join_keys)
        .groupBy(*searches.columns, F.shiftright("draw", shift).alias("bucket"))
        .agg(
            F.sum("size").alias("words"),
            F.min("draw").alias("least"),
            F.max("draw").alias("greatest"),
        )
    )
    bucket_window = Window.partitionBy("budget", "source").orderBy("bucket")
    prior_words = F.sum("words").over(bucket_window) - F.col("words")
    return (
        histogram.withColumns(
            {"wanted": F.col("wanted") - prior_words, "prefix": F.col("bucket")}
        )
        .filter((F.col("wanted") > 0) & (F.col("wanted") <= F.col("words")))
        .drop("bucket")
    )

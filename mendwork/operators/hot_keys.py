"""Hot key detection and isolation, so that only skewed keys incur extra shuffles."""

from collections.abc import Callable, Collection, Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLE_FRACTION = 0.01
_MIN_SAMPLED_ROWS = 10

# AQE sizes partitions by compressed bytes, which can put millions of narrow rows in one task.
# Sizing by row count keeps each task's aggregates and sorts the same size as the table grows.
ROWS_PER_TASK = 250_000

# A key is hot once it would fill this fraction of an average shuffle partition.
_PARTITION_SHARE = 0.25


def detect_hot_keys(df: DataFrame, keys: Sequence[str]) -> tuple[list[int], int]:
    """Sample `df` and return hot key hashes (at most four per partition) and estimated row count."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_counts = (
        df.sample(SAMPLE_FRACTION, seed=0)
        .groupBy(F.xxhash64(*keys).alias("key"))
        .count()
    )
    avg_rows = key_counts.agg(F.sum("count")).scalar() / num_partitions
    threshold = (
        F.least(avg_rows, F.lit(ROWS_PER_TASK * SAMPLE_FRACTION)) * _PARTITION_SHARE
    )
    is_hot = F.col("count") >= F.greatest(threshold, F.lit(_MIN_SAMPLED_ROWS))
    flagged = key_counts.withColumn("hot_key", F.when(is_hot, F.col("key")))
    hot_key_hashes, sample_size = flagged.agg(
        F.collect_list("hot_key"), F.sum("count")
    ).first()
    return hot_key_hashes, round((sample_size or 0) / SAMPLE_FRACTION)


def apply_with_hot_key_isolation(
    df: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, bool], DataFrame],
    hot_values: Collection[object] | None = None,
) -> DataFrame:
    """Apply `transform(df, sliced)` to regular and hot keys separately and union the results.

    Regular keys are partitioned by key first, so their aggregates and windows share one shuffle.
    Hot keys are passed without repartitioning, to be aggregated and then sorted in slices.
    Sampling affects only the partition count and routing: each row takes exactly one path, and
    both paths must produce the same result. Passing the first key column's known hot values as
    `hot_values` replaces the sample with a row count.
    """
    hot_keys, row_count = (
        detect_hot_keys(df, keys)
        if hot_values is None
        else (list(hot_values), df.count())
    )
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, ceil(row_count / ROWS_PER_TASK))
    if not hot_keys:
        return transform(df.repartition(num_partitions, *keys), False)
    key_expr = F.xxhash64(*keys) if hot_values is None else F.col(keys[0])
    is_hot = key_expr.isNotNull() & key_expr.isin(hot_keys)
    regular_df = transform(df.filter(~is_hot).repartition(num_partitions, *keys), False)
    return regular_df.unionByName(transform(df.filter(is_hot), True))

"""Joins that let adaptive query execution (AQE) split a hot key across tasks.

Spark splits a skewed join partition only if both inputs come directly from a shuffle, and never
on the null-supplying side of an outer join. These operators meet both conditions. None of them
uses a broadcast hint: Spark chooses a broadcast when it has measured one side to be small.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mendwork.functions.logic import all_true

_MAX_HASH_ROWS_PER_TASK = 2_000_000


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup that was aggregated by the join keys.

    A plain join would share a stage with that aggregate, and with any later step on the same keys,
    which prevents skew splitting. Recomputing the keys before and after gives it its own stage.
    """
    key_exprs = {key: F.when(F.col(key).isNotNull(), F.col(key)) for key in keys}
    return df.join(lookup.withColumns(key_exprs), list(keys), how).withColumns(
        key_exprs
    )


def hint_sort_merge(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that neither side is collected on the driver for a broadcast.

    Spark estimates sizes from compressed files and does not account for arrays that grow or are
    exploded. It may therefore broadcast a DataFrame that is many times the size of its input.
    """
    return df.hint("merge")


def hint_shuffle_hash_if_fits(lookup: DataFrame, row_count: int) -> DataFrame:
    """Hint a shuffle hash join if a narrow lookup of up to `row_count` rows fits in task memory.

    The probe side is then streamed without sorting or buffering, regardless of row width or key
    skew. A hash table cannot spill, so a lookup with too many rows per core gets no hint and
    falls back to a sort-merge join.
    """
    spark = lookup.sparkSession
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    tasks = min(num_partitions, spark.sparkContext.defaultParallelism)
    return (
        lookup.hint("shuffle_hash")
        if row_count <= tasks * _MAX_HASH_ROWS_PER_TASK
        else lookup
    )


def semi_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows of `left` whose key exists in `right`. Duplicates in `right` have no effect."""
    matched = lookup_join(left, right.select(*keys).distinct(), keys, "left_semi")
    return matched.select(*left.columns)


def anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows of `left` whose key does not exist in `right`. Null keys never match."""
    unmatched = lookup_join(left, right.select(*keys).distinct(), keys, "left_anti")
    return unmatched.select(*left.columns)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join using null-safe equality on the keys."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = all_true(
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_keys.items()
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def pad_children(
    children: DataFrame, parents: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add a placeholder child, null except for its key, for each parent key with no children.

    For parents with a non-null key, an inner join to the result is equivalent to a left join to
    `children`. Unlike the left join, AQE can split it when one parent has most of the children.
    """
    all_keys = parents.select(*keys, F.lit(False).alias("_has_child")).unionByName(
        children.select(*keys, F.lit(True).alias("_has_child"))
    )
    unmatched_keys = (
        all_keys.groupBy(*keys)
        .agg(F.max("_has_child").alias("_has_child"))
        .filter(~F.col("_has_child"))
        .select(*keys)
    )
    return children.unionByName(unmatched_keys, allowMissingColumns=True)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )

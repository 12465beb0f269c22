"""Exact medians of groups too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mendwork.operators.joins import null_safe_join


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, bin_width: float
) -> DataFrame:
    """Return the `value_count` and `median` of each group that has a non-null value.

    Spark's built-in `median` holds all values of a group in one task. This uses a histogram with
    bins of `bin_width` to find the one or two bins containing the middle ranks, and sorts only
    those. The bin width affects how the work is distributed, not the result.
    """
    value_counts = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .count()
        .withColumn("_bin", F.floor(F.col(value_col) / bin_width))
    )
    group_window = Window.partitionBy(*keys)
    median_bins = (
        value_counts.groupBy(*keys, "_bin")
        .agg(F.sum("count").alias("count"))
        .withColumns(
            {
                "value_count": F.sum("count").over(group_window),
                "_below": F.sum("count").over(group_window.orderBy("_bin"))
                - F.col("count"),
            }
        )
        .filter(_contains_median_rank())
        .drop("count")
    )
    bin_window = Window.partitionBy(*keys, "_bin").orderBy(value_col)
    return (
        null_safe_join(value_counts, median_bins, [*keys, "_bin"])
        .withColumn(
            "_below", F.col("_below") + F.sum("count").over(bin_window) - F.col("count")
        )
        .filter(_contains_median_rank())
        .groupBy(*keys, "value_count")
        .agg(F.avg(value_col).alias("median"))
    )


def _contains_median_rank() -> Column:
    """Test whether the `count` values ranked after the first `_below` include a median rank."""
    rank_offset = F.col("_below")
    total = F.col("value_count")
    return (2 * rank_offset <= total) & (2 * (rank_offset + F.col("count")) >= total)

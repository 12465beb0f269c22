"""Column expressions and join helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mendwork.sources.scratch import materialize_with_metrics

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

BROADCAST_LIMIT_BYTES = 32 << 20
_ROW_BYTES = 64


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def document_key() -> Column:
    """Build a null-safe join key that distinguishes different texts with the same `doc_id`."""
    # Keep the hash nullable to match its materialized copy; a cast would trigger a shuffle.
    text_hash = F.when(F.col("text").isNotNull(), F.xxhash64("text"))
    return F.struct(F.col("doc_id"), text_hash.alias("text_hash"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once per row.

    The optimizer may inline a named column into the lambda of an array function, which then
    recomputes it for every element and takes quadratic time on a long text.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def map_sliding_windows(
    items: Column, width: int, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply `func(window, start)` to each sliding window of `width` items. `start` is 1-based."""
    last = F.size(items) - (width - 1)
    starts = F.when(last >= 1, F.sequence(F.lit(1), last)).otherwise(
        F.array().cast("array<int>")
    )
    return F.transform(starts, lambda start: func(F.slice(items, start, width), start))


def wrap_rows(docs: DataFrame, **extra_cols: Column) -> DataFrame:
    """Nest each row in a `row` struct so `extra_cols` can be added without name collisions."""
    return docs.select(
        F.struct("*").alias("row"),
        *(value.alias(name) for name, value in extra_cols.items())
    )


def broadcast_if_small(df: DataFrame, text_column: str | None = None) -> DataFrame:
    """Materialize a narrow DataFrame and add a broadcast hint if it fits the size limit.

    Larger DataFrames use a shuffle join, where adaptive query execution handles skewed keys.
    `text_column` names the single variable-width column, if any.
    """
    text_bytes = (
        F.coalesce(F.octet_length(text_column), F.lit(0)) if text_column else F.lit(0)
    )
    stored_df, metrics = materialize_with_metrics(
        df, size=F.sum(text_bytes + _ROW_BYTES)
    )
    return (
        F.broadcast(stored_df)
        if (metrics["size"] or 0) <= BROADCAST_LIMIT_BYTES
        else stored_df
    )

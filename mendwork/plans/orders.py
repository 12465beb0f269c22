"""Deduplication of work orders and their operations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mendwork.functions.text import is_non_blank
from mendwork.operators.changes import latest_per_key
from mendwork.operators.joins import semi_join


def latest_orders(work_orders: DataFrame) -> DataFrame:
    """Return the latest version of each work order with a non-null order number."""
    valid_orders = work_orders.filter(F.col("ordem").isNotNull())
    return latest_per_key(valid_orders, ["ordem"], "data_hora_atualizacao_ods")


def distinct_operations(
    operations: DataFrame, of_orders: DataFrame | None = None
) -> DataFrame:
    """Return operations with an order number, deduplicated on all columns as they have no key.

    If `of_orders` is given, operations are first filtered to its non-blank `ordem` values.
    """
    if of_orders is not None:
        operations = semi_join(
            operations, of_orders.filter(is_non_blank("ordem")), ["ordem"]
        )
    return operations.filter(F.col("ordem").isNotNull()).distinct()

"""Numeric expressions that handle null and NaN values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from mendwork.functions import ColumnOrName, as_column


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null."""
    return F.when(~F.isnan(value), as_column(value))


def or_zero(value: ColumnOrName) -> Column:
    """Replace null with a zero of the same type."""
    return F.coalesce(value, F.lit(0))


def is_positive_finite(value: ColumnOrName) -> Column:
    """Check for a positive, finite value. NaN fails because Spark orders it above infinity."""
    return (as_column(value) > 0) & (as_column(value) < float("inf"))

"""Storage protocols that loads use to read and write tables."""

from collections.abc import Sequence
from datetime import datetime
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession


class Table(Protocol):
    """A persistent, single-writer table whose writes are atomic for readers."""

    def exists(self) -> bool:
        """Return whether the table exists."""

    def read(self, spread_from: datetime | None = None) -> DataFrame:
        """Read all rows, with lowercase column names.

        `spread_from` is a partitioning hint, not a filter. Incremental readers pass their lower
        bound on change time so that a range-partitioned read can balance recent rows across tasks.
        """

    def read_sites(
        self,
        path_column: str,
        sites: Sequence[str],
        spread_from: datetime | None = None,
    ) -> DataFrame:
        """Like `read`, but filter to rows whose location path starts with one of the sites."""

    def create(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Create the table with its initial rows. The merge `keys` must be non-null."""

    def append(self, df: DataFrame) -> int:
        """Append rows by column name, creating the table if needed. Return the number written."""

    def replace(self, df: DataFrame) -> int:
        """Overwrite the table and return the number of rows written."""

    def merge(
        self,
        keys: Sequence[str],
        updates: DataFrame,
        inserts: DataFrame,
        keep_later_by: str | None = None,
    ) -> int:
        """Apply `updates`, which must be unique on `keys`, to matching rows and append `inserts`.

        If `keep_later_by` names a change time column, rows newer than their update are left
        unchanged; nulls sort first. Return the number of rows updated.
        """


class Store(Protocol):
    """A collection of named tables."""

    spark: SparkSession

    def table(self, name: str) -> Table:
        """Return a handle to the named table, which may not exist yet."""

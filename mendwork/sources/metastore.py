"""Spark catalog tables, which other sessions and persistent views can reference by name.

The catalog persists across applications if it is backed by a metastore. Sessions cache table file
listings, so a long-running session needs `REFRESH TABLE` to see another session's writes.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from mendwork.functions.paths import at_sites
from mendwork.operators.changes import write_merged
from mendwork.operators.columns import align_by_name, lowercase_column_names


def quote_identifier(*parts: str) -> str:
    """Quote a simple or multipart identifier for Spark SQL."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def quote_literal(text: str) -> str:
    """Quote a Spark SQL string literal, for statements that cannot be parameterised."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass(frozen=True)
class CatalogDatabase:
    """A `Store` backed by one database in the Spark catalog."""

    spark: SparkSession
    name: str

    def create(self, folder: str) -> None:
        """Create the database, located under `folder`, if it does not exist."""
        location = quote_literal(f"{folder}/{self.name}.db")
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quote_identifier(self.name)} LOCATION {location}"
        )

    def table(self, name: str) -> "CatalogTable":
        return CatalogTable(self.spark, self.name, name)

    def define_view(self, name: str, query: str) -> None:
        """Create or replace a persistent view."""
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {quote_identifier(self.name, name)} AS {query}"
        )


@dataclass(frozen=True)
class CatalogTable:
    """A `Table` backed by an external Parquet table in the catalog.

    Appends become visible on job commit, so their atomicity depends on the output committer.
    Overwrites go to a new folder, and the table location is then switched atomically.
    Files are never deleted.
    """

    spark: SparkSession
    database: str
    name: str

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self._full_name)

    def link(self, path: str) -> None:
        """Register existing Parquet data as an external table without moving it."""
        self.spark.catalog.createTable(self._full_name, path, "parquet")

    def read(self, spread_from: datetime | None = None) -> DataFrame:
        self.spark.catalog.refreshTable(self._full_name)
        return lowercase_column_names(self.spark.table(self._full_name))

    def read_sites(
        self,
        path_column: str,
        sites: Sequence[str],
        spread_from: datetime | None = None,
    ) -> DataFrame:
        return self.read().filter(at_sites(path_column, sites))

    def create(self, df: DataFrame, keys: Sequence[str]) -> None:
        self.append(df)

    def append(self, df: DataFrame) -> int:
        if not self.exists():
            return self.replace(df)
        aligned_df = align_by_name(df, self.read().schema)
        return _write_and_count(
            aligned_df,
            lambda observed_df: observed_df.write.insertInto(self._full_name),
        )

    def replace(self, df: DataFrame) -> int:
        database_location = self.spark.catalog.getDatabase(self.database).locationUri
        folder = f"{database_location}/{self.name}/{uuid4().hex}"
        row_count = _write_and_count(
            df, lambda observed_df: observed_df.write.parquet(folder)
        )
        if self.exists():
            self.spark.sql(
                f"ALTER TABLE {self._full_name} SET LOCATION {quote_literal(folder)}"
            )
        else:
            self.link(folder)
        return row_count

    def merge(
        self,
        keys: Sequence[str],
        updates: DataFrame,
        inserts: DataFrame,
        keep_later_by: str | None = None,
    ) -> int:
        return write_merged(
            self.read(), keys, updates, inserts, keep_later_by, self.replace
        )

    @property
    def _full_name(self) -> str:
        return quote_identifier(self.database, self.name)


def _write_and_count(df: DataFrame, write: Callable[[DataFrame], None]) -> int:
    observation = Observation()
    write(df.observe(observation, F.count("*").alias("rows")))
    return observation.get["rows"]

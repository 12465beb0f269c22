"""Parquet tables that can be safely written to during concurrent reads.

Parquet files cannot be updated in place, and a failed append may leave partial output. Each write
therefore goes to a new numbered folder and becomes visible only once a commit marker is created
next to it. Nothing is overwritten or deleted:

    equipment_target.parquet                              base data
    equipment_target.writes/00000001-replace/             failed write, never read
    equipment_target.writes/00000002-replace/             supersedes all earlier data
    equipment_target.writes/00000002-replace.published
    equipment_target.writes/00000003-append/              appended rows
    equipment_target.writes/00000003-append.published
    equipment_target.writes/00000004-versions-ab12/       merge-on-read upserts, with a label
    equipment_target.writes/00000004-versions-ab12.published

A label is an idempotency key identifying a write's input, so a restarted writer can skip the write.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mendwork.functions.paths import at_sites
from mendwork.operators.changes import (
    repartition_by_change_time,
    upsert,
    version_order_columns,
    write_merged,
)
from mendwork.operators.columns import (
    align_by_name,
    find_change_time_column,
    lowercase_column_names,
)
from mendwork.sources.files import Folder
from mendwork.sources.scratch import create_scratch_folder

_APPEND = "append"
_REPLACE = "replace"
_VERSIONS = "versions"
_MARKER_SUFFIX = ".published"
_WRITE_NAME = re.compile(
    rf"\d+-(?P<kind>{_APPEND}|{_REPLACE}|{_VERSIONS})(-(?P<label>[\w-]+))?"
)


def _parse_write_name(path: str, group: str) -> str | None:
    """Extract the `kind` or `label` from a write's folder name."""
    match = _WRITE_NAME.fullmatch(path.rpartition("/")[2])
    return match and match[group]


class _WriteLog:
    """A table's commit log, stored as numbered write folders and their commit markers."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = path
        self._folder = Folder(spark, path)

    def next_path(self, kind: str, label: str | None = None) -> str:
        names = filter(_WRITE_NAME.match, self._folder.names())
        last_write_id = max((int(name.partition("-")[0]) for name in names), default=0)
        return f"{self._path}/{last_write_id + 1:08d}-{kind}" + (
            f"-{label}" if label else ""
        )

    def publish(self, path: str) -> None:
        self._folder.add_marker(path.rpartition("/")[2] + _MARKER_SUFFIX)

    def published_paths(self) -> list[str]:
        markers = (
            name for name in self._folder.names() if name.endswith(_MARKER_SUFFIX)
        )
        return [
            f"{self._path}/{marker.removesuffix(_MARKER_SUFFIX)}" for marker in markers
        ]

    def live_paths(self, base_paths: Sequence[str] = ()) -> list[str]:
        paths = list(base_paths)
        for path in self.published_paths():
            paths = (
                [path]
                if _parse_write_name(path, "kind") == _REPLACE
                else [*paths, path]
            )
        return paths

    def paths_before(self, path: str) -> list[str]:
        names = filter(_WRITE_NAME.fullmatch, self._folder.names())
        return [
            write_path
            for name in names
            if (write_path := f"{self._path}/{name}") < path
        ]


class ParquetTable:
    """A `Table` that applies the writes in `folder` on top of optional Parquet data at `base`."""

    def __init__(
        self, spark: SparkSession, folder: str, base: str | None = None
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.base = base
        # Committed files are immutable, so cache their schemas to avoid repeated inference jobs.
        self._schemas: dict[str, StructType] = {}
        self._writes = _WriteLog(spark, folder)

    def paths(self) -> list[str]:
        """Return the files and folders in the table's current snapshot."""
        base_exists = self.base is not None and Folder(self.spark, self.base).exists()
        return self._writes.live_paths([self.base] if base_exists else [])

    def obsolete_paths(self) -> list[str]:
        """Return superseded and failed writes, which can be deleted once no reader uses them."""
        live_paths = self._writes.live_paths()
        earlier_paths = self._writes.paths_before(live_paths[-1]) if live_paths else []
        return [path for path in earlier_paths if path not in live_paths]

    def exists(self) -> bool:
        return bool(self.paths())

    def state(self) -> list[object]:
        """Return a fingerprint that changes when a write commits or the base data is replaced."""
        return [
            Folder(self.spark, p).stamp() if p == self.base else p for p in self.paths()
        ]

    def labels(self) -> list[str | None]:
        """Return the labels of all committed writes in order, including superseded ones."""
        return [
            _parse_write_name(path, "label") for path in self._writes.published_paths()
        ]

    def unmerged_paths(self) -> list[str]:
        """Return the `add_versions` writes that are merged on read until the next `compact`."""
        return [
            path
            for path in self.paths()
            if _parse_write_name(path, "kind") == _VERSIONS
        ]

    def read(self, spread_from: datetime | None = None) -> DataFrame:
        paths = self.paths()
        if not paths:
            raise FileNotFoundError(f"no table at {self.base or self.folder}")
        unmerged_paths = [
            path for path in paths if _parse_write_name(path, "kind") == _VERSIONS
        ]
        df = lowercase_column_names(
            self._scan([path for path in paths if path not in unmerged_paths])
        )
        if not unmerged_paths:
            return df
        versions_df = self._scan(unmerged_paths)
        keys, order_columns = (
            versions_df.schema[name].dataType.names for name in ("key", "version")
        )
        updates_df = versions_df.select("key.*", "version.*")
        return upsert(
            df, updates_df, keys, change_time=order_columns[0], only_newer=True
        )

    def read_last_write(self) -> DataFrame:
        """Read only the rows added by the latest write."""
        return self.spark.read.schema(self.read().schema).parquet(self.paths()[-1])

    def read_sites(
        self,
        path_column: str,
        sites: Sequence[str],
        spread_from: datetime | None = None,
    ) -> DataFrame:
        return self.read().filter(at_sites(path_column, sites))

    def create(self, df: DataFrame, keys: Sequence[str]) -> None:
        self.append(df)

    def append(self, df: DataFrame, label: str | None = None) -> int:
        """Append rows by column name, unless a write with the same label is already committed."""
        if label and label in self.labels():
            return 0
        if not self.exists():
            return self.replace(df, label)
        if self.unmerged_paths():
            self.compact()
        return self._write(align_by_name(df, self.read().schema), _APPEND, label)

    def replace(self, df: DataFrame, label: str | None = None) -> int:
        return self._write(df, _REPLACE, label)

    def add_versions(self, df: DataFrame, keys: Sequence[str], change_time: str) -> int:
        """Upsert one version per key into an existing table, writing only those versions.

        Reads keep the latest version of each key, so upserts are idempotent and order-independent.
        """
        order_columns = version_order_columns(df, keys, change_time)
        versions_df = df.select(
            F.struct(*keys).alias("key"), F.struct(*order_columns).alias("version")
        )
        return self._write(versions_df, _VERSIONS)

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

    def compact(self) -> None:
        """Rewrite the table into evenly sized files, ordered by change time if it has one."""
        df = self.read()
        change_time = find_change_time_column(df)
        self.replace(
            repartition_by_change_time(df, change_time)
            if change_time
            else df.hint("rebalance")
        )

    def publish(self, path: str) -> None:
        """Atomically commit a completed write, making it visible to readers."""
        self._writes.publish(path)

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        cached_schema = self._schemas.get(paths[0])
        df = (
            self.spark.read.schema(cached_schema) if cached_schema else self.spark.read
        ).parquet(*paths)
        self._schemas[paths[0]] = df.schema
        return df

    def _write(self, df: DataFrame, kind: str, label: str | None = None) -> int:
        path = self._writes.next_path(kind, label)
        observation = Observation()
        df.observe(observation, F.count("*").alias("rows")).write.parquet(path)
        row_count = observation.get["rows"]
        if kind == _REPLACE:
            self._schemas = {path: df.schema}
        if row_count or kind == _REPLACE:
            self.publish(path)
        return row_count


class SitePartitionedTable:
    """A report partitioned by site, so each site can be read or overwritten independently.

    The site column is also kept in the data files to preserve its string value. Partition discovery
    would infer a numeric type from folder names and lose the distinction between null and ''.
    """

    _FOLDER_COLUMN = "site_folder"

    def __init__(self, spark: SparkSession, folder: str, site_column: str) -> None:
        self.spark = spark
        self.site_column = site_column
        self._writes = _WriteLog(spark, folder)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire report."""
        self._writes.publish(self._write(df, _REPLACE))

    def replace_site(self, df: DataFrame, site: str) -> None:
        """Overwrite one site's partition, even if `df` has no rows for that site."""
        path = self._write(df.filter(F.col(self.site_column) == site), _APPEND)
        Folder(self.spark, f"{path}/{self._FOLDER_COLUMN}={site}").create()
        self._writes.publish(path)

    def site_paths(self) -> dict[str, str]:
        """Return the current partition path for each site."""
        prefix = f"{self._FOLDER_COLUMN}="
        return {
            name.removeprefix(prefix): f"{path}/{name}"
            for path in self._writes.live_paths()
            for name in Folder(self.spark, path).names()
            if name.startswith(prefix)
        }

    def read(self, schema: StructType) -> DataFrame:
        """Read all site partitions."""
        return self.spark.read.schema(schema).parquet(*self.site_paths().values())

    def _write(self, df: DataFrame, kind: str) -> str:
        path = self._writes.next_path(kind)
        # Rebalance to avoid many small files while still splitting skewed sites.
        (
            df.withColumn(self._FOLDER_COLUMN, F.col(self.site_column))
            .hint("rebalance", self._FOLDER_COLUMN)
            .write.partitionBy(self._FOLDER_COLUMN)
            .parquet(path)
        )
        return path


@dataclass(frozen=True)
class ParquetStore:
    """A `Store` of the `<name>.parquet` tables in `data_dir`. All writes go to `output_dir`."""

    spark: SparkSession
    data_dir: str
    output_dir: str
    _tables: dict[str, ParquetTable] = field(
        default_factory=dict, init=False, repr=False
    )

    def table(self, name: str) -> ParquetTable:
        if name not in self._tables:
            writes_dir = f"{self.output_dir}/{name}.writes"
            base_path = f"{self.data_dir}/{name}.parquet"
            self._tables[name] = ParquetTable(self.spark, writes_dir, base_path)
        return self._tables[name]


def open_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> ParquetStore:
    """Open a store over `data_dir`. Omit `output_dir` for a dry run that writes to scratch."""
    return ParquetStore(spark, data_dir, output_dir or create_scratch_folder(spark))


def open_folder_store(spark: SparkSession, folder: str | None = None) -> ParquetStore:
    """Open a store that reads and writes in one folder, by default a new scratch folder."""
    folder = folder or create_scratch_folder(spark)
    return ParquetStore(spark, folder, folder)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the current snapshot of a table in `data_dir`, including writes committed there."""
    return open_folder_store(spark, data_dir).table(name).read()

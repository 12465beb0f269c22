"""JDBC-backed tables in a relational database.

Spark's JDBC writer commits each partition separately and does not support updates. Rows are
therefore written in parallel to a staging table, then applied in a single database transaction.
"""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from datetime import datetime
from itertools import pairwise

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

from mendwork.operators.columns import (
    find_change_time_column,
    columns_of_type,
    lowercase_column_names,
    create_empty_df,
    require_columns,
)
from mendwork.sources.scratch import temporary_copy

_DEFAULT_OPTIONS = {
    "preferTimestampNTZ": "true",
    "fetchsize": "10000",
    "batchsize": "10000",
}


@dataclass(frozen=True)
class Database:
    """A `Store` accessed over JDBC. `options` are Spark JDBC options, such as `user`.

    Spark maps string columns to a large-object type, which some databases cannot compare.
    String keys are therefore created as `key_type` and compared as `comparison_type`, which must
    be at least one character longer.

    With `scope_at_source`, loads push the joins of history and text to tasks down to the database,
    so only in-scope rows are transferred. This requires `REPLACE` support and comparable key types.
    """

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    table_names: Mapping[str, str] = field(default_factory=dict)
    max_connections: int = 8
    key_type: str = "VARCHAR(900)"
    comparison_type: str = "VARCHAR(4000)"
    scope_at_source: bool = False

    def table(self, name: str) -> "JdbcTable":
        """Return the table for a logical `name`, applying any override in `table_names`."""
        return JdbcTable(self, self.table_names.get(name, name))

    def read(self, table: str, predicates: list[str] | None = None) -> DataFrame:
        """Read a table or a parenthesised subquery, with one partition per predicate."""
        return self.spark.read.jdbc(
            self.url, table, predicates=predicates, properties=self._properties()
        )

    def write(
        self, df: DataFrame, table: str, mode: str, keys: Sequence[str] = ()
    ) -> None:
        """Write without staging. String `keys` must be non-null and are created as `key_type`."""
        properties = {**self._properties(), "numPartitions": str(self.max_connections)}
        string_keys = [key for key in keys if key in columns_of_type(df, StringType)]
        if string_keys:
            column_types = ", ".join(f"`{key}` {self.key_type}" for key in string_keys)
            properties["createTableColumnTypes"] = column_types
        df.write.jdbc(self.url, table, mode, properties)

    def create_table(
        self, table: str, schema: StructType, keys: Sequence[str] = ()
    ) -> None:
        """Create an empty table, with an index on the merge `keys` if any are given."""
        self.write(create_empty_df(self.spark, schema), table, "errorifexists", keys)
        if keys:
            index = f"{table.rpartition('.')[2]}_key"
            self.execute(
                f"CREATE INDEX {index} ON {table} ({', '.join(map(_quote_identifier, keys))})"
            )

    def execute(self, *statements: str) -> list[int]:
        """Run the statements in one transaction and return the affected row count of each."""
        with (
            self._connection() as connection,
            closing(connection.createStatement()) as statement,
        ):
            connection.setAutoCommit(False)
            try:
                row_counts = [statement.executeUpdate(sql) for sql in statements]
            except BaseException:
                connection.rollback()
                raise
            connection.commit()
        return row_counts

    def has_table(self, table: str) -> bool:
        """Return whether a table exists, given its unquoted `[[database.]schema.]table` name."""
        with self._connection() as connection:
            metadata = connection.getMetaData()
            if metadata.storesUpperCaseIdentifiers():
                table = table.upper()
            elif metadata.storesLowerCaseIdentifiers():
                table = table.lower()
            database, schema, name = [None, None, *table.split(".")][-3:]
            result_set = metadata.getTables(
                database, schema or connection.getSchema(), name, None
            )
            with closing(result_set):
                # getTables treats the name as a LIKE pattern, where '_' matches any character.
                while result_set.next():
                    if result_set.getString("TABLE_NAME").lower() == name.lower():
                        return True
        return False

    def _properties(self) -> dict[str, str]:
        return {**_DEFAULT_OPTIONS, **self.options}

    def _connection(self) -> closing[JavaObject]:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.options.items():
            properties.setProperty(name, value)
        return closing(java.sql.DriverManager.getConnection(self.url, properties))


@dataclass(frozen=True)
class JdbcTable:
    """A `Table` in a database that supports `MERGE`."""

    database: Database
    name: str

    def exists(self) -> bool:
        return self.database.has_table(self.name)

    def read(self, spread_from: datetime | None = None) -> DataFrame:
        """Read the table, partitioned into equal ranges of its change time column if it has one."""
        return lowercase_column_names(
            self.database.read(self.name, self._spans(spread_from))
        )

    def read_sites(
        self,
        path_column: str,
        sites: Sequence[str],
        spread_from: datetime | None = None,
    ) -> DataFrame:
        """Read the sites, partitioned by time range to split large ones, or by site as a fallback."""
        column = self._quoted_columns()[path_column.lower()]
        max_partitions = self.database.max_connections
        site_filters = _site_predicates(column, sites)
        if time_filters := self._spans(spread_from):
            predicates = [
                f"({time_filter}) AND ({' OR '.join(site_filters)})"
                for time_filter in time_filters
            ]
        else:
            predicates = [
                " OR ".join(site_filters[i::max_partitions])
                for i in range(min(max_partitions, len(site_filters)))
            ]
        return lowercase_column_names(self.database.read(self.name, predicates))

    def read_with_tasks(
        self,
        key: str,
        task_type: str,
        sites: Sequence[str],
        spread_from: datetime | None = None,
    ) -> DataFrame:
        """Join to tasks on `key` in the database, ignoring spaces, and return one row per match.

        Only tasks whose notification matches `task_type` and `sites` are included. The database may
        ignore case and padding, so compared values are returned as `scope_<column>` to be rechecked.
        """
        tasks = self.database.table("tasks")
        notifications = self.database.table("notifications")
        scope_columns = {
            **tasks._qualified("t", "numero_objeto", "numero_nota"),
            **notifications._qualified("n", "nota", "tipo_nota", "local_instalacao"),
        }
        task_key, parent_key, notification_key, type_column, path_column = (
            scope_columns.values()
        )
        join_key = self._qualified("r", key)[key]
        escaped_type = task_type.replace("'", "''")
        select_list = ", ".join(
            f"{column} AS scope_{name}" for name, column in scope_columns.items()
        )
        join_query = (
            f"(SELECT r.*, {select_list} FROM {self.name} r "
            f"JOIN {tasks.name} t ON REPLACE({task_key}, ' ', '') = REPLACE({join_key}, ' ', '') "
            f"JOIN {notifications.name} n ON {notification_key} = {parent_key} "
            f"WHERE {type_column} = '{escaped_type}' AND ({' OR '.join(_site_predicates(path_column, sites))})) j"
        )
        return lowercase_column_names(
            self.database.read(join_query, self._spans(spread_from))
        )

    def create(self, df: DataFrame, keys: Sequence[str]) -> None:
        self._create_if_missing(df, keys)
        self.append(df)

    def append(self, df: DataFrame) -> int:
        self._create_if_missing(df)
        with self._staged(df, "inserts") as (staging, row_count):
            self.database.execute(self._insert_statement(staging, df))
        return row_count

    def replace(self, df: DataFrame) -> int:
        self._create_if_missing(df)
        with self._staged(df, "inserts") as (staging, row_count):
            self.database.execute(
                f"DELETE FROM {self.name}", self._insert_statement(staging, df)
            )
        return row_count

    def merge(
        self,
        keys: Sequence[str],
        updates: DataFrame,
        inserts: DataFrame,
        keep_later_by: str | None = None,
    ) -> int:
        with (
            self._staged(updates, "updates", keys) as (staged_updates, _),
            self._staged(inserts, "inserts") as (staged_inserts, _),
        ):
            updated_count, _ = self.database.execute(
                self._update_statement(staged_updates, updates, keys, keep_later_by),
                self._insert_statement(staged_inserts, inserts),
            )
        return updated_count

    def _spans(self, spread_from: datetime | None) -> list[str] | None:
        """Build disjoint change time range predicates that cover all current and future rows."""
        if (
            change_time := find_change_time_column(self.database.read(self.name))
        ) is None:
            return None
        column = _quote_identifier(change_time)
        bounds_query = (
            f"(SELECT MIN({column}) oldest, MAX({column}) newest FROM {self.name}) t"
        )
        min_time, max_time = self.database.read(bounds_query).first()
        start = spread_from or min_time
        num_partitions = self.database.max_connections
        if max_time is None or start >= max_time or num_partitions == 1:
            return None
        bounds = [
            f"{{ts '{(start + (max_time - start) * i / num_partitions).isoformat(' ', 'seconds')}'}}"
            for i in range(1, num_partitions)
        ]
        ranges = [
            f"{column} >= {low} AND {column} < {high}" for low, high in pairwise(bounds)
        ]
        return [
            f"{column} < {bounds[0]} OR {column} IS NULL",
            *ranges,
            f"{column} >= {bounds[-1]}",
        ]

    def _create_if_missing(self, df: DataFrame, keys: Sequence[str] = ()) -> None:
        if not self.exists():
            self.database.create_table(self.name, df.schema, keys)

    @contextmanager
    def _staged(
        self, df: DataFrame, suffix: str, keys: Sequence[str] = ()
    ) -> Iterator[tuple[str, int]]:
        """Overwrite a staging table with `df`, yield its name and row count, and drop it on exit."""
        require_columns(self.database.read(self.name), df.columns, self.name)
        staging = f"{self.name}_staged_{suffix}"
        try:
            # Materialize first so the connection limit does not reduce upstream parallelism.
            with temporary_copy(self.database.spark, df) as materialized_df:
                row_count = materialized_df.count()
                self.database.write(materialized_df, staging, "overwrite", keys)
            # A task lost after committing but before reporting success inserts duplicates on retry.
            if (
                self.database.read(f"(SELECT COUNT(*) n FROM {staging}) t").first()[0]
                != row_count
            ):
                raise RuntimeError(
                    f"a retried task doubled rows in {staging}; run the load again"
                )
            yield staging, row_count
        finally:
            if self.database.has_table(staging):
                self.database.execute(f"DROP TABLE {staging}")

    def _quoted_columns(self) -> dict[str, str]:
        """Map lowercase column names to quoted identifiers in the database's casing."""
        return {
            name.lower(): _quote_identifier(name)
            for name in self.database.read(self.name).columns
        }

    def _qualified(self, alias: str, *names: str) -> dict[str, str]:
        quoted_columns = self._quoted_columns()
        return {name: f"{alias}.{quoted_columns[name]}" for name in names}

    def _insert_statement(self, staging: str, df: DataFrame) -> str:
        target_columns = self._quoted_columns()
        insert_list = ", ".join(target_columns[name.lower()] for name in df.columns)
        select_list = ", ".join(map(_quote_identifier, df.columns))
        return f"INSERT INTO {self.name} ({insert_list}) SELECT {select_list} FROM {staging}"

    def _update_statement(
        self,
        staging: str,
        df: DataFrame,
        keys: Sequence[str],
        keep_later_by: str | None,
    ) -> str:
        target_columns = self._quoted_columns()
        join_conditions = []
        for key in keys:
            target_key = f"t.{target_columns[key.lower()]}"
            source_key = f"s.{_quote_identifier(key)}"
            join_conditions.append(f"{target_key} = {source_key}")
            if key in columns_of_type(df, StringType):
                # SQL equality ignores trailing spaces; append a sentinel to make them significant.
                join_conditions.append(
                    f"{self._closed(target_key)} = {self._closed(source_key)}"
                )
        assignments = ", ".join(
            f"{target_columns[name.lower()]} = s.{_quote_identifier(name)}"
            for name in df.drop(*keys).columns
        )
        match_clause = "MATCHED"
        if keep_later_by is not None:
            target_time = f"t.{target_columns[keep_later_by.lower()]}"
            match_clause += f" AND ({target_time} IS NULL OR {target_time} <= s.{_quote_identifier(keep_later_by)})"
        # SQL Server requires a semicolon after MERGE, which other databases reject.
        terminator = ";" if self.database.url.startswith("jdbc:sqlserver:") else ""
        return (
            f"MERGE INTO {self.name} t USING {staging} s ON {' AND '.join(join_conditions)} "
            f"WHEN {match_clause} THEN UPDATE SET {assignments}{terminator}"
        )

    def _closed(self, expr: str) -> str:
        return f"CAST({{fn CONCAT({expr}, '|')}} AS {self.database.comparison_type})"


def _site_predicates(column: str, sites: Sequence[str]) -> list[str]:
    """Build disjoint `LIKE` predicates matching paths that start with any of the site codes."""
    if not all(site.isalnum() for site in sites):
        raise ValueError(f"site codes must consist of letters and digits: {sites}")
    # Keep only the shortest of any overlapping prefixes to avoid reading rows twice.
    prefixes = sorted({min(filter(site.startswith, sites), key=len) for site in sites})
    return [f"{column} LIKE '{prefix}%'" for prefix in prefixes] or ["1 = 0"]


def _quote_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'

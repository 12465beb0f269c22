"""Helpers for building small test tables and comparing results regardless of row order."""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from mendwork import schemas


def day(day_of_year: float) -> datetime:
    """Return the timestamp for a day of 2024, where day 1 is January 1."""
    return datetime(2024, 1, 1) + timedelta(days=day_of_year - 1)


def make_df(spark: SparkSession, ddl: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema such as 'key string, value long'."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(_to_arrow_table(schema, records), schema)


def table(spark: SparkSession, name: str, rows: Sequence[Mapping]) -> DataFrame:
    """Create a DataFrame with a maintenance table's schema. Omitted columns are null."""
    return spark.createDataFrame(
        _to_arrow_table(schemas.TABLES[name], rows), schemas.TABLES[name]
    )


def write_rows(path: Path, name: str, rows: Sequence[Mapping]) -> None:
    """Write rows of a maintenance table to one Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(schemas.TABLES[name], rows), path)


def write_tables(data_dir: Path, **rows_by_table: Sequence[Mapping]) -> str:
    """Write all tables to `data_dir` and return its path. Omitted tables are written empty."""
    for name in schemas.TABLES:
        write_rows(data_dir / f"{name}.parquet", name, rows_by_table.pop(name, []))
    assert not rows_by_table, "unknown tables"
    return str(data_dir)


def _to_arrow_table(schema: StructType, rows: Sequence[Mapping]) -> pa.Table:
    assert all(row.keys() <= set(schema.names) for row in rows), "unknown columns"
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples."""
    return sort_rows(df.select(*columns).collect() if columns else df.collect())


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows as tuples, nulls first and NaNs last, comparing floats to 9 significant digits."""

    def sort_key(value: object) -> tuple:
        if isinstance(value, float):
            return (2, 0) if math.isnan(value) else (1, float(f"{value:.9g}"))
        return (0, 0) if value is None else (1, value)

    return sorted(map(tuple, rows), key=lambda row: [sort_key(value) for value in row])


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a query in DuckDB against the tables in `data_dir`."""
    with duckdb.connect() as conn:
        for name in schemas.TABLES:
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return conn.sql(query).to_arrow_table()


def assert_equals_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that `df` matches the query's column names, types and rows, ignoring row order."""
    actual = df.toArrow()
    expected = run_sql(query, data_dir)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for got, want in zip(
        *(sort_rows(zip(*t.to_pydict().values())) for t in (actual, expected))
    ):
        assert got == want or all(map(_is_close, got, want)), f"{got} is not {want}"


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override the Spark session config for the duration of a `with` block."""
    original = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)

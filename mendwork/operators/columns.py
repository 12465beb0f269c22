"""Column projection, schema validation, casting and null normalization."""

from collections.abc import Collection, Iterable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    StringType,
    StructType,
    TimestampNTZType,
)

from mendwork.functions import ColumnOrName, as_column
from mendwork.functions.numbers import nan_to_null
from mendwork.functions.text import null_to_empty
from mendwork.functions.times import time_literal


class SchemaMismatchError(ValueError):
    """Raised when a table does not have the columns that a job requires."""


def project(df: DataFrame, **columns: ColumnOrName) -> DataFrame:
    """Select columns in the given order, using each keyword as the output column name."""
    return df.select(*alias_columns(columns))


def alias_columns(columns: Mapping[str, ColumnOrName]) -> list[Column]:
    """Return the mapping's values as columns aliased to their keys."""
    return [as_column(value).alias(name) for name, value in columns.items()]


def project_prefixed(df: DataFrame, prefix: str, names: Sequence[str]) -> DataFrame:
    """Select columns and prefix their names to avoid collisions in a join."""
    return df.select(*names).toDF(*(prefix + name for name in names))


def lowercase_column_names(df: DataFrame) -> DataFrame:
    """Lowercase column names to match this library's convention; source databases use uppercase."""
    names = [name.lower() for name in df.columns]
    return df if names == df.columns else df.toDF(*names)


def columns_of_type(df: DataFrame, *types: type[DataType]) -> list[str]:
    """Return the names of the columns with any of the given types, in schema order."""
    return [field.name for field in df.schema if isinstance(field.dataType, types)]


def find_change_time_column(df: DataFrame) -> str | None:
    """Return the `_ods` timestamp column recording when a row reached the source store, if any."""
    timestamp_columns = columns_of_type(df, TimestampNTZType)
    return next(
        (name for name in timestamp_columns if name.lower().endswith("_ods")), None
    )


def require_columns(
    df: DataFrame, names: Iterable[str], table: str = "the input"
) -> None:
    """Raise `SchemaMismatchError` unless `df` has all the named columns."""
    present = {name.lower() for name in df.columns}
    missing = [name for name in names if name.lower() not in present]
    if missing:
        raise SchemaMismatchError(f"{table} lacks the columns {', '.join(missing)}")


def cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select exactly the schema's columns, in order, and cast them to its types.

    A missing column raises `SchemaMismatchError` immediately. Nulls are preserved, but a value
    that cannot be cast fails the job regardless of ANSI mode.
    """
    require_columns(df, schema.names)
    source_types = {field.name.lower(): field.dataType for field in df.schema}
    casts = {
        field.name: _strict_cast(field.name, field.dataType)
        for field in schema
        if source_types[field.name.lower()] != field.dataType
    }
    return df.withColumns(casts).select(*schema.names)


def _strict_cast(name: str, data_type: DataType) -> Column:
    value = F.col(name)
    error_message = F.concat(
        F.lit(f"malformed {data_type.simpleString()} in {name}: "), value.cast("string")
    )
    return F.when(
        value.isNotNull(),
        F.coalesce(value.try_cast(data_type), F.raise_error(error_message)),
    )


def align_by_name(df: DataFrame, schema: StructType) -> DataFrame:
    """Align `df` to a target schema by column name, filling target-only columns with null."""
    target_columns = {name.lower() for name in schema.names}
    source_columns = {name.lower() for name in df.columns}
    if not source_columns <= target_columns:
        extra_columns = ", ".join(sorted(source_columns - target_columns))
        raise SchemaMismatchError(f"the target lacks the columns {extra_columns}")
    null_columns = {
        field.name: F.lit(None).cast(field.dataType)
        for field in schema
        if field.name.lower() not in source_columns
    }
    return cast_to_schema(df.withColumns(null_columns), schema)


def align_by_position(df: DataFrame, schema: StructType) -> DataFrame:
    """Align `df` to a target schema by column position, ignoring its column names."""
    if len(df.columns) != len(schema):
        raise SchemaMismatchError(
            f"{len(df.columns)} columns do not line up with the target's {len(schema)}"
        )
    return cast_to_schema(df.toDF(*schema.names), schema)


def nulls_to_blank(df: DataFrame, exclude: Collection[str] = ()) -> DataFrame:
    """Replace nulls with '' in string columns not in `exclude`. Other types keep their nulls."""
    string_cols = columns_of_type(df, StringType)
    return df.withColumns(
        {name: null_to_empty(name) for name in string_cols if name not in exclude}
    )


def missing_to_null(df: DataFrame, null_values: Collection[str] = ()) -> DataFrame:
    """Replace NaN, and any string that exactly matches one of `null_values`, with null."""
    cleaned = {
        name: nan_to_null(name) for name in columns_of_type(df, DoubleType, FloatType)
    }
    if null_values:
        for name in columns_of_type(df, StringType):
            cleaned[name] = F.when(~F.col(name).isin(*null_values), F.col(name))
    return df.withColumns(cleaned)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Build a small DataFrame, such as a run summary, without starting a Python worker."""

    def to_lit(value: object, data_type: DataType) -> Column:
        return (
            time_literal(value)
            if isinstance(value, datetime)
            else F.lit(value).cast(data_type)
        )

    records = [
        F.struct(
            *(
                to_lit(value, field.dataType)
                for value, field in zip(row, schema, strict=True)
            )
        )
        for row in rows
    ]
    single_row_df = spark.range(0, 1, numPartitions=1)
    return single_row_df.select(F.inline(F.array(*records))).toDF(*schema.names)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return create_literal_df(spark, [[None] * len(schema)], schema).limit(0)

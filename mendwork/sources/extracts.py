"""Read and write delimited extract files, which store every value as a string."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mendwork.operators.columns import cast_to_schema
from mendwork.schemas import TEXT, build_schema

# Quotes are escaped by doubling, so backslashes, spaces and line breaks are treated literally.
_FORMAT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable across Spark tasks, so keep each file small.
ROWS_PER_FILE = 1_000_000


def write_extract(df: DataFrame, path: str) -> None:
    """Write a DataFrame as CSV files with headers. The output directory must not already exist."""
    string_df = df.select(*(F.col(name).cast("string") for name in df.columns))
    string_df.write.options(
        **_FORMAT, quoteAll=True, maxRecordsPerFile=ROWS_PER_FILE
    ).csv(path)


def read_extract(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read extract files and cast them to the schema. Empty fields are read as null.

    The job fails on a header that differs from the schema, on a row with too few or too many
    fields, and on a malformed number or timestamp.
    """
    string_df = (
        spark.read.schema(build_schema(**dict.fromkeys(schema.names, TEXT)))
        .options(**_FORMAT, multiLine=True, enforceSchema=False, mode="FAILFAST")
        .csv(path)
    )
    return cast_to_schema(string_df, schema)

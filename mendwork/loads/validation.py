"""Validate equipment attributes that arrive as strings and cast them to their target types."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mendwork.loads.definitions import EQUIPMENT
from mendwork.operators.joins import union_all
from mendwork.sources.parquet import open_store

TYPED_TABLE = "equipment_typed"
QUARANTINE_TABLE = "equipment_quarantine"

MISSING_MARKERS = ("", "Null")

# Source column -> (typed column name, data type, regex that valid values must match).
_CONVERSIONS = {
    "equi_an_construcao": ("construction_year", "int", r"\A[1-9][0-9]{3}\z"),
    "equi_dt_inicio_operacao": (
        "service_date",
        "date",
        r"\A[1-9][0-9]{3}-[0-9]{2}-[0-9]{2}\z",
    ),
}


class MalformedValuesError(ValueError):
    """Raised when a strict load encounters values that cannot be converted."""


def with_typed_attributes(equipment_df: DataFrame) -> DataFrame:
    """Add the typed columns and `bad_columns`, which lists malformed columns (null if none)."""
    typed_cols, error_exprs = {}, []
    for name, (typed_name, data_type, pattern) in _CONVERSIONS.items():
        text = F.trim(name)
        typed_cols[typed_name] = F.when(text.rlike(pattern), text.try_cast(data_type))
        error_exprs.append(
            F.when(typed_cols[typed_name].isNull() & ~text.isin(*MISSING_MARKERS), name)
        )
    bad_columns = F.nullif(F.concat_ws(",", *error_exprs), F.lit(""))
    return equipment_df.withColumns({**typed_cols, "bad_columns": bad_columns})


def validate_equipment_types(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write valid equipment rows to the typed table and quarantine the rest with their raw values.

    Returns the validation result for every row. With `strict`, any malformed value fails the job
    after the quarantine table is written, leaving the typed table unchanged.
    """
    store = open_store(spark, data_dir, output_dir)
    typed_table = store.table(TYPED_TABLE)
    quarantine_table = store.table(QUARANTINE_TABLE)
    parsed_df = with_typed_attributes(store.table(EQUIPMENT.source).read())
    is_valid = F.col("bad_columns").isNull()

    invalid_count = quarantine_table.replace(parsed_df.filter(~is_valid))
    if strict and invalid_count:
        raise MalformedValuesError(
            f"{invalid_count} malformed rows are in {quarantine_table.folder}"
        )
    typed_table.replace(parsed_df.filter(is_valid).drop(*_CONVERSIONS))
    return union_all([typed_table.read(), quarantine_table.read()]).select(
        EQUIPMENT.key,
        EQUIPMENT.change_time,
        "construction_year",
        "service_date",
        "bad_columns",
    )

"""Status history activity metrics, computed with sketches to avoid large shuffles."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mendwork.functions.times import month_of
from mendwork.operators.columns import project
from mendwork.sources.parquet import open_store, read_table

SKETCH_TABLE = "monthly_activity"

# 2^14 registers give a standard error below 1% in sketches of at most 16 kB.
SKETCH_BITS = 14

# Maps each kind of hot key to its status history column.
HOT_KEY_COLUMNS = {
    "object": "hiso_cd_objeto",
    "user": "hiso_cd_usuario_modificacao",
    "screen": "hiso_cd_transacao_sap",
}


def _rtrim_to_null(column: str) -> Column:
    return F.nullif(F.rtrim(column), F.lit(""))


def monthly_sketches(history: DataFrame) -> DataFrame:
    """Compute monthly row counts and HyperLogLog sketches of objects and users."""
    return (
        history.filter(F.col("hiso_dt_modificacao_status").isNotNull())
        .groupBy(month_of("hiso_dt_modificacao_status").alias("month"))
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg(_rtrim_to_null("hiso_cd_objeto"), SKETCH_BITS).alias(
                "objects"
            ),
            F.hll_sketch_agg(
                _rtrim_to_null("hiso_cd_usuario_modificacao"), SKETCH_BITS
            ).alias("users"),
        )
    )


def activity_by_period(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches into estimates for every month, every year and 'all'."""
    month = F.col("month").cast("string")
    periods = F.array(F.substring(month, 1, 7), F.substring(month, 1, 4), F.lit("all"))
    return (
        sketches.withColumn("period_name", F.explode(periods))
        .groupBy("period_name")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("objects")).alias("objects"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("users"),
        )
    )


def approx_active_objects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the tasks and users active per month, year and overall, from stored sketches."""
    store = open_store(spark, data_dir, output_dir)
    sketch_table = store.table(SKETCH_TABLE)
    sketch_table.replace(monthly_sketches(store.table("status_history").read()))
    return activity_by_period(sketch_table.read())


def approx_history_flooders(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find the objects, users and screens that account for at least `share` of the history rows.

    `freqItems` returns at most 2 / share candidates of each kind, with no false negatives.
    A second scan counts only those, so the many infrequent values are never shuffled.
    """
    history = read_table(spark, data_dir, "status_history")
    key_values = project(
        history,
        **{kind: _rtrim_to_null(column) for kind, column in HOT_KEY_COLUMNS.items()}
    )
    candidates = dict(
        zip(
            HOT_KEY_COLUMNS,
            key_values.freqItems(list(HOT_KEY_COLUMNS), share / 2).first(),
        )
    )
    candidate_columns = {
        kind: F.when(F.col(kind).isin(values), F.col(kind))
        for kind, values in candidates.items()
    }
    return (
        project(key_values, **candidate_columns)
        .unpivot([], list(HOT_KEY_COLUMNS), "kind", "culprit")
        .dropna()
        .groupBy("kind", "culprit")
        .agg(F.count("*").alias("estimated_rows"))
        .filter(F.col("estimated_rows") / history.agg(F.count("*")).scalar() >= share)
    )

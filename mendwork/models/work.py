"""Predict an operation's actual work hours as a correction to the planners' estimate."""

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mendwork.functions.numbers import is_positive_finite
from mendwork.functions.times import time_literal
from mendwork.models.common import (
    MAX_ITERATIONS,
    PRIOR_ROWS,
    Scored,
    category_tokens,
    with_features,
    word_tokens,
)
from mendwork.sources.parquet import read_table
from mendwork.sources.scratch import materialize

TRAIN_CUTOFF = date(2024, 1, 1)


def _build_examples(operations_df: DataFrame) -> DataFrame:
    # A work centre code is a three-letter trade code followed by the site code.
    categories = category_tokens(
        trade=F.substring("ct", 1, 3),
        site=F.substr("ct", F.lit(4)),
        sourcing="chave_controle",
        crew="executantes",
        size=F.floor(F.log2("trabalho")),
    )
    log_ratio = F.ln("trabalho_real") - F.ln("trabalho")
    return (
        operations_df.filter(
            is_positive_finite("trabalho") & F.col("data_inicio").isNotNull()
        )
        .distinct()
        .select(
            "numero_objeto_operacao",
            "trabalho",
            "trabalho_real",
            "data_inicio",
            F.concat(categories, word_tokens("texto_operacao")).alias("tokens"),
            F.when(is_positive_finite("trabalho_real"), log_ratio).alias("label"),
        )
    )


def score_operation_work(
    operations_df: DataFrame, train_cutoff: date = TRAIN_CUTOFF
) -> Scored:
    """Score operations from the cutoff onwards by ridge regression on log(actual / planned hours).

    Overruns are multiplicative, and their geometric mean approximates the median, which minimizes
    absolute error. Mean absolute error is compared against that of the planners' estimates.
    """
    examples_df = with_features(materialize(_build_examples(operations_df)))
    is_before_cutoff = F.col("data_inicio") < time_literal(train_cutoff)
    has_label = F.isnotnull("label")
    train_df = examples_df.filter(is_before_cutoff & has_label)
    inference_df = examples_df.filter(~is_before_cutoff)
    if train_size := train_df.count():
        estimator = LinearRegression(
            maxIter=MAX_ITERATIONS,
            tol=1e-4,
            regParam=PRIOR_ROWS / train_size,
            standardization=False,
        )
        inference_df = estimator.fit(train_df).transform(inference_df)
    else:
        inference_df = inference_df.withColumn("prediction", F.lit(0.0))

    scored_df = inference_df.withColumn(
        "predicted_hours", F.col("trabalho") * F.exp("prediction")
    )
    actual_hours = F.col("trabalho_real")
    metrics_df = scored_df.filter(has_label).agg(
        F.count("*").alias("rows"),
        F.avg(F.abs(F.col("predicted_hours") - actual_hours)).alias("mean_error"),
        F.avg(F.abs(F.col("trabalho") - actual_hours)).alias("planners_mean_error"),
    )
    return Scored(
        scored_df.select(
            "numero_objeto_operacao", "trabalho", "trabalho_real", "predicted_hours"
        ),
        metrics_df.first().asDict(),
    )


def predict_operation_work(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the actual work hours of each recent or upcoming operation."""
    operations_df = read_table(spark, data_dir, "order_operations")
    return score_operation_work(operations_df).reported("operation work")

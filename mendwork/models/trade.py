"""Classify tasks by trade based on their short text."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mendwork.functions.logic import flag
from mendwork.functions.numbers import or_zero
from mendwork.functions.times import time_literal
from mendwork.models.common import Scored, word_tokens
from mendwork.operators.columns import project
from mendwork.operators.joins import lookup_join
from mendwork.plans.tasks import distinct_tasks
from mendwork.sources.parquet import read_table
from mendwork.sources.scratch import materialize, materialize_with_metrics

TRAIN_CUTOFF = date(2024, 1, 1)

# Every task is scored against every trade code. Higher cardinality indicates the wrong column.
MAX_TRADES = 10_000


def _with_suggested_trade(train_df: DataFrame, inference_df: DataFrame) -> DataFrame:
    """Add `suggested_trade` and `confidence`. The suggestion is null if the training set is empty.

    The vocabulary includes every training token. Tasks with no in-vocabulary tokens fall back to
    the class priors.
    """
    trade_stats = (
        train_df.groupBy("trade")
        .agg(F.count("*").alias("tasks"), F.sum(F.size("tokens")).alias("words"))
        .orderBy("trade")
        .take(MAX_TRADES + 1)
    )
    if len(trade_stats) > MAX_TRADES:
        raise ValueError(f"the tasks name more than {MAX_TRADES} trades")
    if not trade_stats:
        defaults = {
            "suggested_trade": F.lit(None).cast("string"),
            "confidence": F.lit(0.0),
        }
        return inference_df.withColumns(defaults)

    counts_df, vocab_metrics = materialize_with_metrics(
        train_df.select("trade", F.explode("tokens").alias("word"))
        .groupBy("word", "trade")
        .count()
        .groupBy("word")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("trade", "count"))).alias(
                "counts"
            )
        ),
        words=F.count("*"),
    )
    labels = F.lit([row.trade for row in trade_stats])
    log_likelihoods = F.zip_with(
        labels,
        F.lit([float(row.words + vocab_metrics["words"]) for row in trade_stats]),
        lambda trade, total: F.log(
            (or_zero(F.try_element_at("counts", trade)) + 1) / total
        ),
    )
    tokens_df = inference_df.select("numero_objeto", F.explode("tokens").alias("word"))
    # Sort to make floating-point summation deterministic, so identical texts get identical scores.
    likelihoods_df = (
        lookup_join(
            tokens_df,
            counts_df.select("word", log_likelihoods.alias("logs")),
            ["word"],
            "inner",
        )
        .groupBy("numero_objeto")
        .agg(F.sort_array(F.collect_list("logs")).alias("evidence"))
    )
    log_priors = F.transform(
        F.lit([row.tasks for row in trade_stats]), lambda count: F.log(count)
    )
    scores = F.aggregate(
        "evidence",
        log_priors,
        lambda acc, logs: F.zip_with(acc, logs, lambda x, y: x + y),
    )
    max_score = F.col("best")
    prediction = F.element_at(labels, F.array_position("scores", max_score).cast("int"))
    normalizer = F.aggregate(
        "scores", F.lit(0.0), lambda acc, score: acc + F.exp(score - max_score)
    )
    return (
        inference_df.join(likelihoods_df, "numero_objeto", "left")
        .withColumn("scores", F.coalesce(scores, log_priors))
        .withColumn("best", F.array_max("scores"))
        .withColumns({"suggested_trade": prediction, "confidence": 1 / normalizer})
    )


def score_task_trade(tasks_df: DataFrame, train_cutoff: date = TRAIN_CUTOFF) -> Scored:
    """Train naive Bayes on labelled tasks created before the cutoff and score all other tasks."""
    trade = F.col("codigo_grupo_code_medida")
    is_training = trade.isNotNull() & (
        F.col("data_criacao") < time_literal(train_cutoff)
    )
    examples_df = project(
        distinct_tasks(
            tasks_df, "codigo_grupo_code_medida", "texto_breve_medida", "data_criacao"
        ),
        numero_objeto="numero_objeto",
        trade=trade,
        teaches=F.coalesce(is_training, F.lit(False)),
        tokens=word_tokens("texto_breve_medida"),
    )
    examples_df = materialize(examples_df)
    scored_df = _with_suggested_trade(
        examples_df.filter("teaches"), examples_df.filter(~F.col("teaches"))
    )
    scored_df = materialize(
        scored_df.select("numero_objeto", "trade", "suggested_trade", "confidence")
    )
    metrics_df = scored_df.dropna(subset="trade").agg(
        F.count("*").alias("rows"),
        F.avg(flag(F.col("suggested_trade") == F.col("trade"))).alias("accuracy"),
    )
    return Scored(scored_df.drop("trade"), metrics_df.first().asDict())


def suggest_task_trade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a trade for recent tasks and for tasks with no assigned trade."""
    return score_task_trade(read_table(spark, data_dir, "tasks")).reported("task trade")

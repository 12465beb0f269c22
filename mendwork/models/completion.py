"""Predict on-time completion of new tasks, so planners can follow up early on those at risk."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mendwork.functions.logic import flag
from mendwork.functions.paths import site_code
from mendwork.functions.times import add_days, calendar_days, time_literal
from mendwork.models.common import (
    Scored,
    category_tokens,
    probability_quality,
    with_features,
    with_probability,
    word_tokens,
)
from mendwork.operators.columns import project
from mendwork.plans.tasks import distinct_tasks
from mendwork.rules.tasks import task_priority
from mendwork.settings import AS_OF
from mendwork.sources.parquet import read_table
from mendwork.sources.scratch import materialize

HORIZON_DAYS = 90

# The gap prevents label leakage: every training task's horizon ends before scoring begins.
TRAIN_CUTOFF = date(2023, 7, 1)
SCORE_FROM = date(2023, 10, 1)

_CREATION_TIME_COLUMNS = (
    "numero_nota",
    "codigo_code_medida",
    "codigo_grupo_code_medida",
    "codigo_parceiro_responsavel",
    "texto_breve_medida",
    "data_criacao",
    "data_conclusao_planejada",
)


def _build_examples(tasks_df: DataFrame, notifications_df: DataFrame) -> DataFrame:
    deduped_df = distinct_tasks(tasks_df, *_CREATION_TIME_COLUMNS, "data_conclusao")
    parents_df = project(
        notifications_df, numero_nota="nota", type="tipo_nota", path="local_instalacao"
    )
    days_planned = calendar_days("data_criacao", "data_conclusao_planejada")
    categories = category_tokens(
        priority=task_priority(),
        trade="codigo_grupo_code_medida",
        responsible="codigo_parceiro_responsavel",
        type="type",
        site=site_code("path"),
        time_planned=F.floor(F.log2(days_planned)),
    )
    return project(
        deduped_df.dropna(subset="data_criacao").join(
            parents_df, "numero_nota", "left"
        ),
        numero_objeto="numero_objeto",
        created_at="data_criacao",
        tokens=F.concat(categories, word_tokens("texto_breve_medida")),
        label=flag(F.col("data_conclusao") <= add_days("data_criacao", HORIZON_DAYS)),
    )


def score_task_completion(
    tasks_df: DataFrame,
    notifications_df: DataFrame,
    train_cutoff: date = TRAIN_CUTOFF,
    score_from: date = SCORE_FROM,
    as_of: date = AS_OF,
) -> Scored:
    """Score recent tasks using logistic regression on features available at task creation.

    Evaluation metrics cover only the scored tasks whose horizon has elapsed.
    """
    examples_df = with_features(
        materialize(_build_examples(tasks_df, notifications_df))
    )
    created_at = F.col("created_at")
    scored_df = with_probability(
        examples_df.filter(created_at < time_literal(train_cutoff)),
        examples_df.filter(created_at >= time_literal(score_from)),
    )
    eval_df = scored_df.filter(add_days(created_at, HORIZON_DAYS) < time_literal(as_of))
    return Scored(
        scored_df.select("numero_objeto", "probability"), probability_quality(eval_df)
    )


def predict_task_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each recent task is completed within 90 days of creation."""
    tables = (read_table(spark, data_dir, name) for name in ("tasks", "notifications"))
    return score_task_completion(*tables).reported("task completion")

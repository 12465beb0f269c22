"""Predict the risk of an equipment breakdown in the next six months."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mendwork.functions.logic import flag
from mendwork.functions.times import day_of
from mendwork.models.common import (
    Scored,
    category_tokens,
    probability_quality,
    with_features,
    with_probability,
)
from mendwork.operators.changes import latest_per_key
from mendwork.operators.columns import project
from mendwork.rules.notifications import BREAKDOWN
from mendwork.sources.parquet import read_table
from mendwork.sources.scratch import materialize

SCORE_ON = date(2024, 1, 1)
HORIZON_MONTHS = 6
TRAINING_PERIODS = 3

_NUMERIC_FEATURES = (
    "log_notifications",
    "log_breakdowns",
    "log_recent_notifications",
    "log_months_known",
)


def _cutoff_dates(scoring_date: date) -> Column:
    """Explode into the scoring date and the earlier training cutoffs, spaced one horizon apart."""
    periods = range(TRAINING_PERIODS + 1)
    return F.explode(
        F.array(
            *(F.add_months(F.lit(scoring_date), -HORIZON_MONTHS * n) for n in periods)
        )
    )


def _build_examples(
    equipment_df: DataFrame, notifications_df: DataFrame, scoring_date: date
) -> DataFrame:
    """Build point-in-time features and a next-horizon breakdown label per equipment and cutoff."""
    keys = ["code", "cutoff"]
    cutoff = F.col("cutoff")
    day = F.col("day")
    versions_df = project(
        equipment_df.dropna(subset="equi_cd_equipamento"),
        code="equi_cd_equipamento",
        cutoff=_cutoff_dates(scoring_date),
        changed_at="equi_df_atualizacao_ods",
        criticality="equi_in_criticidade",
        trade="equi_cd_classe",
        maker="equi_nm_fabricante",
        built=F.col("equi_an_construcao").try_cast("smallint"),
    ).filter(day_of("changed_at") < cutoff)
    snapshots_df = latest_per_key(
        versions_df, keys, "changed_at", known_since=F.min(day_of("changed_at"))
    )

    is_past = day < cutoff
    is_breakdown = F.col("is_breakdown")
    is_recent = is_past & (day >= F.add_months(cutoff, -HORIZON_MONTHS))
    is_in_horizon = ~is_past & (day < F.add_months(cutoff, HORIZON_MONTHS))
    counts_df = (
        project(
            notifications_df,
            code="equipamento",
            cutoff=_cutoff_dates(scoring_date),
            day=day_of("data_criacao"),
            is_breakdown=F.col("tipo_intervencao") == BREAKDOWN,
        )
        .groupBy(*keys)
        .agg(
            F.count_if(is_past).alias("past"),
            F.count_if(is_past & is_breakdown).alias("breakdowns"),
            F.count_if(is_recent).alias("recent"),
            F.count_if(is_in_horizon & is_breakdown).alias("coming"),
        )
    )
    return project(
        snapshots_df.join(counts_df, keys, "left").fillna(
            0, ["past", "breakdowns", "recent"]
        ),
        equi_cd_equipamento="code",
        cutoff=cutoff,
        past_notifications="past",
        log_notifications=F.log1p("past"),
        log_breakdowns=F.log1p("breakdowns"),
        log_recent_notifications=F.log1p("recent"),
        log_months_known=F.log1p(F.datediff(cutoff, "known_since") / 30),
        tokens=category_tokens(
            criticality="criticality",
            trade="trade",
            maker="maker",
            season=F.month(cutoff),
            decades=F.floor((F.year(cutoff) - F.col("built")) / 10),
        ),
        label=flag(F.col("coming") > 0),
    )


def score_breakdown_risk(
    equipment_df: DataFrame, notifications_df: DataFrame, scoring_date: date = SCORE_ON
) -> Scored:
    """Score equipment as of a date using logistic regression trained on prior six-month periods.

    Records dated on or after `scoring_date` are used only for evaluation.
    """
    examples_df = with_features(
        materialize(_build_examples(equipment_df, notifications_df, scoring_date)),
        _NUMERIC_FEATURES,
    )
    is_current = F.col("cutoff") == F.lit(scoring_date)
    scored_df = with_probability(
        examples_df.filter(~is_current), examples_df.filter(is_current)
    )
    return Scored(
        scored_df.select("equi_cd_equipamento", "past_notifications", "probability"),
        probability_quality(scored_df),
    )


def predict_equipment_breakdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the six-month breakdown probability for each piece of equipment."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("equipment_source", "notifications")
    )
    return score_breakdown_risk(*tables).reported("equipment breakdowns")

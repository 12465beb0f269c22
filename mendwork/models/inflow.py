"""Forecast weekly notification volume for each site."""

import math
from collections.abc import Sequence
from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mendwork.functions.numbers import or_zero
from mendwork.functions.paths import site_code
from mendwork.functions.times import calendar_days, time_literal
from mendwork.models.common import Scored
from mendwork.operators.columns import project
from mendwork.settings import SITES
from mendwork.sources.parquet import read_table
from mendwork.sources.scratch import materialize

FIRST_WEEK = date(2024, 4, 1)
WEEKS_AHEAD = 13
BASELINE_WEEKS = 52

# Half-lives of the recency weights, in weeks. The overall level can be estimated from a few months
# of data, while seasonality and each site's share need years.
LEVEL_HALF_LIFE = 26
PATTERN_HALF_LIFE = 104

# Ridge penalty, as a pseudo-count of notifications, that shrinks trend and seasonality to zero.
PRIOR_NOTIFICATIONS = 50.0

_WEEKS_PER_YEAR = 365.25 / 7


def _weekly_counts(
    notifications_df: DataFrame, first_week: date, weeks: int
) -> DataFrame:
    """Count notifications by site and `week`, where week 0 is the first forecast week."""
    created_at = F.col("data_criacao")
    week = F.floor(calendar_days(F.lit(first_week), created_at) / 7)
    return (
        notifications_df.filter(
            created_at < time_literal(first_week + timedelta(weeks=weeks))
        )
        .groupBy(site_code("local_instalacao").alias("cod_plat"), week.alias("week"))
        .count()
    )


def _recency_weight(half_life: int) -> Column:
    return F.pow(F.lit(2.0), F.col("week") / half_life)


def _trend_seasonality_features() -> list[Column]:
    years = F.col("week") / _WEEKS_PER_YEAR
    # The trend saturates over a decade to limit the leverage of outlier dates.
    return [10 * F.tanh(years / 10), F.sin(years * math.tau), F.cos(years * math.tau)]


def _fit_trend_seasonality(history_df: DataFrame) -> Column:
    """Fit trend and seasonality, and return their multiplicative factor for each `week`.

    Uses ridge regression on log weekly totals, weighting each week by recency and notification
    count. The sparser the history, the more the factor shrinks towards 1.
    """
    features = [F.lit(1.0), *_trend_seasonality_features()]
    weight = _recency_weight(PATTERN_HALF_LIFE) * F.col("total")
    products = [
        F.sum(weight * x * y) for x in features for y in [*features, F.log("total")]
    ]
    totals_df = history_df.groupBy("week").agg(F.sum("count").alias("total"))
    sums = np.reshape(
        totals_df.agg(*map(or_zero, products)).first(), (len(features), -1)
    )
    penalty = np.diag([0.0] + [PRIOR_NOTIFICATIONS] * (len(features) - 1))
    coefficients = np.linalg.lstsq(sums[:, :-1] + penalty, sums[:, -1])[0].tolist()
    return F.exp(sum(coef * x for coef, x in zip(coefficients[1:], features[1:])))


def _estimate_level(history_df: DataFrame, trend_seasonality: Column) -> float:
    """Estimate recent total weekly inflow net of trend and seasonality. Empty weeks count as 0."""
    weight = _recency_weight(LEVEL_HALF_LIFE)
    min_week, weighted_count = history_df.agg(
        F.min("week"), F.sum(weight * F.col("count"))
    ).first()
    weeks_df = history_df.sparkSession.range(min_week or -1, 0, numPartitions=1).toDF(
        "week"
    )
    return (weighted_count or 0.0) / weeks_df.agg(
        F.sum(weight * trend_seasonality)
    ).first()[0]


def score_site_inflow(
    notifications_df: DataFrame,
    sites: Sequence[str] = SITES,
    first_week: date = FIRST_WEEK,
    weeks: int = WEEKS_AHEAD,
) -> Scored:
    """Forecast each site top-down, as its share of the overall level, trend and seasonality.

    A single site has too few notifications to estimate seasonality. The model trains on all earlier
    weeks, weighted by recency, and reduces to the site's weighted mean when history is sparse.
    Total absolute error is compared against a baseline of the site's mean over the last year.
    """
    counts_df = materialize(_weekly_counts(notifications_df, first_week, weeks))
    history_df = counts_df.filter(F.col("week") < 0)
    trend_seasonality = _fit_trend_seasonality(history_df)
    weighted_count = F.sum(_recency_weight(PATTERN_HALF_LIFE) * F.col("count"))
    last_year_count = F.sum(F.when(F.col("week") >= -BASELINE_WEEKS, F.col("count")))
    site_stats_df = history_df.groupBy("cod_plat").agg(
        weighted_count.alias("weighted"),
        (last_year_count / BASELINE_WEEKS).alias("baseline"),
    )
    share = F.try_divide("weighted", history_df.agg(weighted_count).scalar())
    horizon_df = notifications_df.sparkSession.range(0, weeks, numPartitions=1).toDF(
        "week"
    )
    scored_df = project(
        horizon_df.withColumn("cod_plat", F.explode(F.lit(list(sites))))
        .join(site_stats_df, "cod_plat", "left")
        .join(counts_df, ["cod_plat", "week"], "left"),
        cod_plat="cod_plat",
        week_start=F.date_add(F.lit(first_week), F.col("week").cast("int") * 7),
        actual=or_zero("count"),
        forecast=or_zero(
            share * _estimate_level(history_df, trend_seasonality) * trend_seasonality
        ),
        baseline=or_zero("baseline"),
    )
    metrics_df = scored_df.agg(
        F.sum("actual").alias("notifications"),
        F.sum(F.abs(F.col("forecast") - F.col("actual"))).alias("total_error"),
        F.sum(F.abs(F.col("baseline") - F.col("actual"))).alias("baseline_total_error"),
    )
    return Scored(scored_df.drop("baseline"), metrics_df.first().asDict())


def forecast_site_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each site's weekly inflow of notifications for the next quarter."""
    return score_site_inflow(read_table(spark, data_dir, "notifications")).reported(
        "site inflow"
    )

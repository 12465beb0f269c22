"""Tests comparing approximate aggregates to exact results and predictions to holdout data."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from mendwork.models.breakdowns import (
    predict_equipment_breakdowns,
    score_breakdown_risk,
)
from mendwork.models.completion import predict_task_completion
from mendwork.models.inflow import forecast_site_notifications, score_site_inflow
from mendwork.models.trade import score_task_trade, suggest_task_trade
from mendwork.models.work import predict_operation_work
from mendwork.reports.activity import approx_active_objects
from mendwork.reports.tasks import approx_completion_percentiles
from mendwork.sources.parquet import read_table
from mendwork.sql_definitions import expand_subqueries
from tests.support import day, collect_sorted, run_sql, table


@pytest.fixture(scope="module")
def data(larger_data):
    return larger_data


def join_with_expected(result_df, query, data_dir, join_key):
    """Join the result to the output of a SQL query, asserting that their keys match one-to-one."""
    actual_pdf = result_df.toPandas()
    expected_pdf = run_sql(expand_subqueries(query), data_dir).to_pandas()
    joined_pdf = actual_pdf.merge(expected_pdf, on=join_key, validate="one_to_one")
    assert len(joined_pdf) == len(actual_pdf) == len(expected_pdf)
    return joined_pdf


def assert_useful_probabilities(pdf, min_area):
    assert pdf.probability.between(0, 1).all()
    pdf = pdf.dropna(subset="outcome").astype({"outcome": bool})
    n_pos = pdf.outcome.sum()
    n_neg = (~pdf.outcome).sum()
    auc = (pdf.probability.rank()[pdf.outcome].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )
    assert auc >= min_area
    assert abs(pdf.probability.mean() - pdf.outcome.mean()) <= 0.1


def test_approx_active_objects_is_within_tolerance(spark, data):
    expected_sql = """
        SELECT period_name, count(*) AS true_rows,
            count(DISTINCT nullif(rtrim(hiso_cd_objeto, ' '), '')) AS true_objects,
            count(DISTINCT nullif(rtrim(hiso_cd_usuario_modificacao, ' '), '')) AS true_users
        FROM (
            SELECT *, strftime(hiso_dt_modificacao_status, '%Y-%m') AS month_name,
                unnest([month_name, left(month_name, 4), 'all']) AS period_name
            FROM status_history
        )
        WHERE month_name IS NOT NULL
        GROUP BY period_name
    """
    pdf = join_with_expected(
        approx_active_objects(spark, data), expected_sql, data, "period_name"
    )
    assert pdf.row_count.equals(pdf.true_rows)
    assert list(pdf.objects) == pytest.approx(list(pdf.true_objects), rel=0.05, abs=3)
    assert list(pdf.users) == pytest.approx(list(pdf.true_users), rel=0.05, abs=3)


def test_completion_percentile_rank_error_is_within_one_percent(spark, data):
    expected_sql = """
        SELECT cod_plat,
            list_sort(list((epoch_us(data_conclusao) - epoch_us(data_criacao)) / 1e6 / 86400))
                AS spans
        FROM ${reported_tasks}
        WHERE data_conclusao >= data_criacao
        GROUP BY cod_plat
    """
    percentiles_df = approx_completion_percentiles(spark, data)
    for row in join_with_expected(
        percentiles_df, expected_sql, data, "cod_plat"
    ).itertuples():
        assert row.task_count == (size := len(row.spans))
        for quantile, estimate in (
            (0.5, row.p50_days),
            (0.9, row.p90_days),
            (0.99, row.p99_days),
        ):
            min_rank = max(1, math.floor((quantile - 0.01) * size))
            max_rank = min(size, math.ceil((quantile + 0.01) * size + 1))
            assert row.spans[min_rank - 1] <= estimate <= row.spans[max_rank - 1]


def test_completion_model_meets_quality_thresholds(spark, data):
    labels_sql = """
        SELECT DISTINCT numero_objeto,
            CASE WHEN data_criacao < '2024-04-01'
                THEN (data_conclusao <= data_criacao + INTERVAL 90 DAY) IS TRUE
            END AS outcome
        FROM tasks
        WHERE data_criacao >= '2023-10-01'
    """
    scores_pdf = join_with_expected(
        predict_task_completion(spark, data), labels_sql, data, "numero_objeto"
    )
    assert_useful_probabilities(scores_pdf, min_area=0.75)


def test_breakdown_model_meets_quality_thresholds_without_data_leakage(spark, data):
    labels_sql = """
        SELECT equi_cd_equipamento,
            count(*) FILTER (data_criacao < '2024-01-01') AS past,
            count(*) FILTER (
                tipo_intervencao = 'CORRETIVA'
                AND data_criacao >= '2024-01-01' AND data_criacao < '2024-07-01'
            ) > 0 AS outcome
        FROM (
            SELECT DISTINCT equi_cd_equipamento
            FROM equipment_source
            WHERE equi_df_atualizacao_ods < '2024-01-01' AND equi_cd_equipamento IS NOT NULL
        )
        LEFT JOIN notifications ON equipamento = equi_cd_equipamento
        GROUP BY equi_cd_equipamento
    """
    join_key = "equi_cd_equipamento"
    scores_pdf = join_with_expected(
        predict_equipment_breakdowns(spark, data), labels_sql, data, join_key
    )
    assert scores_pdf.past_notifications.equals(scores_pdf.past)
    assert_useful_probabilities(scores_pdf, min_area=0.62)

    pre_cutoff_result = score_breakdown_risk(
        read_table(spark, data, "equipment_source").where(
            F.year("equi_df_atualizacao_ods") < 2024
        ),
        read_table(spark, data, "notifications").where(F.year("data_criacao") < 2024),
    )
    expected = dict(zip(scores_pdf[join_key], scores_pdf.probability))
    assert dict(
        collect_sorted(pre_cutoff_result.rows, join_key, "probability")
    ) == pytest.approx(expected, abs=1e-6)


def test_predicted_hours_have_lower_mae_than_planned_hours(spark, data):
    pdf = predict_operation_work(spark, data).toPandas()
    assert pdf.predicted_hours.between(0, math.inf, inclusive="left").all()
    labeled_pdf = pdf[pdf.trabalho_real > 0]
    model_mae, planned_mae = (
        (estimate - labeled_pdf.trabalho_real).abs().mean()
        for estimate in (labeled_pdf.predicted_hours, labeled_pdf.trabalho)
    )
    assert model_mae <= 0.75 * planned_mae


def test_trade_model_meets_accuracy_threshold(spark, data):
    labels_sql = """
        SELECT DISTINCT numero_objeto, codigo_grupo_code_medida AS trade
        FROM tasks
        WHERE (trade IS NOT NULL AND data_criacao < '2024-01-01') IS NOT TRUE
    """
    pdf = join_with_expected(
        suggest_task_trade(spark, data), labels_sql, data, "numero_objeto"
    )
    assert pdf.suggested_trade.notna().all() and pdf.confidence.between(0, 1).all()
    labeled_pdf = pdf.dropna(subset="trade")
    assert (labeled_pdf.suggested_trade == labeled_pdf.trade).mean() >= 0.65


def test_trade_model_ignores_case_accents_and_whitespace(spark):
    columns = (
        "numero_objeto",
        "texto_breve_medida",
        "codigo_grupo_code_medida",
        "data_criacao",
    )
    train_rows = [("1", "válvula", "TUB", day(-9)), ("2", "cabo", "ELE", day(-9))]
    test_rows = [("3", "valvula"), ("4", "\tVÁLVULA "), ("5", None)]
    result = score_task_trade(
        table(spark, "tasks", [dict(zip(columns, r)) for r in train_rows + test_rows])
    )
    plain_pred, uppercase_pred, null_text_pred = (
        row[1:] for row in collect_sorted(result.rows)
    )
    assert plain_pred == uppercase_pred and plain_pred[0] == "TUB"
    assert null_text_pred[1] == pytest.approx(0.5)


def test_forecast_error_is_within_tolerance_of_prior_year_baseline(spark, data):
    weekly_counts_sql = """
        SELECT site AS cod_plat, week_start,
            count(*) FILTER (date_trunc('week', data_criacao) = week_start) AS true_count,
            count(*) FILTER (data_criacao >= '2023-04-03' AND data_criacao < '2024-04-01') / 52
                AS baseline
        FROM (
            SELECT site, DATE '2024-04-01' + 7 * CAST(unnest(range(13)) AS INTEGER) AS week_start
            FROM ${configured_sites}
        )
        LEFT JOIN notifications ON left(local_instalacao, 6) = site
        GROUP BY site, week_start
    """
    forecast_df = forecast_site_notifications(spark, data)
    pdf = join_with_expected(
        forecast_df, weekly_counts_sql, data, ["cod_plat", "week_start"]
    )
    assert pdf.actual.equals(pdf.true_count) and (pdf.forecast >= 0).all()
    baseline_error = (pdf.baseline - pdf.actual).abs().sum()
    assert (pdf.forecast - pdf.actual).abs().sum() <= 1.2 * baseline_error


def test_trade_model_uses_full_vocabulary(spark):
    def make_task(key, token_ids, trade=None):
        columns = (
            "numero_objeto",
            "texto_breve_medida",
            "codigo_grupo_code_medida",
            "data_criacao",
        )
        return dict(
            zip(columns, (key, " ".join(f"w{n}" for n in token_ids), trade, day(-9)))
        )

    trades = ["ELE", "TUB"] * 100
    train_rows = [
        make_task(f"T{n}", range(100 * n, 100 * n + 100), trade)
        for n, trade in enumerate(trades)
    ]
    test_rows = [make_task(f"{n:05}", [n]) for n in range(20_000)]
    predictions = collect_sorted(
        score_task_trade(table(spark, "tasks", train_rows + test_rows)).rows
    )
    assert [trade for _, trade, _ in predictions] == [
        trades[n // 100] for n in range(20_000)
    ]


def test_trade_model_predicts_majority_class_with_empty_vocabulary(spark):
    train_rows = [
        {
            "numero_objeto": str(n),
            "codigo_grupo_code_medida": trade,
            "data_criacao": day(-9),
        }
        for n, trade in enumerate(["ELE", "TUB", "TUB", "TUB"])
    ]
    test_row = {"numero_objeto": "new", "texto_breve_medida": "cabo"}
    result = score_task_trade(table(spark, "tasks", [*train_rows, test_row]))
    assert collect_sorted(result.rows) == [("new", "TUB", pytest.approx(0.75))]


@pytest.mark.parametrize("stray", [datetime(2020, 5, 1), datetime(1900, 1, 1)])
def test_forecast_is_robust_to_old_outlier_timestamp(spark, data_root, stray):
    notifications_df = read_table(
        spark, str(data_root / "sf0.1"), "notifications"
    ).unionByName(
        table(
            spark,
            "notifications",
            [{"local_instalacao": "900000.1", "data_criacao": stray}],
        )
    )
    metrics = score_site_inflow(notifications_df).quality
    assert metrics["total_error"] < metrics["baseline_total_error"]


@pytest.mark.parametrize("weeks", [3, 300])
def test_forecasts_constant_inflow_from_short_and_long_history(spark, weeks):
    weekly_rows = [
        {"local_instalacao": "900000.1", "data_criacao": day(91 - 7 * week)}
        for week in range(weeks)
    ]
    sparse_site_row = dict(weekly_rows[-1], local_instalacao="900001.1")
    notifications_df = table(
        spark, "notifications", [*weekly_rows, *weekly_rows[:-1], sparse_site_row]
    )
    dense_pred, sparse_pred = collect_sorted(
        score_site_inflow(notifications_df, ["900000", "900001"], weeks=1).rows
    )
    assert (
        dense_pred[-1] + sparse_pred[-1] == pytest.approx(2)
        and 0 < sparse_pred[-1] < 1 / weeks
    )


@pytest.mark.parametrize(
    ("job", "answer"),
    [
        (predict_task_completion, "probability"),
        (predict_equipment_breakdowns, "probability"),
        (predict_operation_work, "predicted_hours"),
        (suggest_task_trade, "confidence"),
        (forecast_site_notifications, "forecast"),
    ],
)
def test_models_return_finite_predictions_on_edge_cases(
    spark, awkward_data, job, answer
):
    predictions = job(spark, awkward_data).toPandas()[answer]
    assert len(predictions) and predictions.between(0, math.inf, inclusive="left").all()

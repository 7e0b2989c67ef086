"""Evaluate the learned models on holdout data."""

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tests.builders import make_df
from tests.comparison import (
    assert_same_rows,
    assert_same_table,
    collect_sorted_rows,
    run_sql,
)
from zonewatt.functions.times import is_before
from zonewatt.jobs.predict import predict_day_with_weather
from zonewatt.learning import tuning
from zonewatt.learning.condition_codes import ConditionModel, impute_condition_codes
from zonewatt.learning.load_model import LoadModel, Hyperparameters
from zonewatt.plans import learning
from zonewatt.plans import shared_sql as sql
from zonewatt.plans.tables import CUTOFF, Tables
from zonewatt.workspace import materialize


@pytest.fixture(scope="module")
def held_out(small_tables):
    statement = f"""
        WITH {sql.HOLDOUT},
        sizes AS (
            SELECT zone, avg(abs(load_mw)) AS scale FROM training
            GROUP BY ALL HAVING count(*) >= 336)
        SELECT zone, timestamp, load_mw, pred_mw AS baseline, scale
        FROM scored JOIN sizes USING (zone)"""
    return run_sql(statement, small_tables).to_pandas()


@pytest.fixture(scope="module")
def odd_load_weather(spark, odd_tables):
    return materialize(Tables(spark, odd_tables).load_weather())


def align_with_holdout(result_df, holdout_pdf):
    result_pdf = result_df.toPandas()
    joined_pdf = result_pdf.merge(holdout_pdf, on=["zone", "timestamp", "load_mw"])
    assert len(joined_pdf) == len(result_pdf) == len(holdout_pdf)
    assert np.isfinite(joined_pdf.select_dtypes("number")).all(axis=None)
    return joined_pdf[joined_pdf["scale"] > 0]


def pinball_loss(pdf, prediction_col, quantile=0.5):
    error = (pdf["load_mw"] - pdf[prediction_col]) / pdf["scale"]
    return np.maximum(quantile * error, (quantile - 1) * error).mean()


def test_forecast_beats_baseline_and_equals_sum_of_contributions(
    spark, small_tables, held_out
):
    forecast_pdf = align_with_holdout(
        learning.learned_load_forecast(spark, small_tables), held_out
    )
    assert np.allclose(forecast_pdf["baseline_mw"], forecast_pdf["baseline"])
    assert pinball_loss(forecast_pdf, "pred_mw") <= 0.6 * pinball_loss(
        forecast_pdf, "baseline"
    )

    contrib_pdf = align_with_holdout(
        learning.explain_load_forecast(spark, small_tables), held_out
    )
    contrib_pdf = contrib_pdf.merge(
        forecast_pdf, on=["zone", "timestamp"], suffixes=("", "_forecast")
    )
    total = (
        contrib_pdf["calendar_mw"]
        + contrib_pdf["recent_load_mw"]
        + contrib_pdf["weather_mw"]
    )
    assert np.allclose(total, contrib_pdf["pred_mw"]) and np.allclose(
        total, contrib_pdf["pred_mw_forecast"]
    )


def test_model_comparison_breaks_ties_by_simplest_model(awkward_spark, odd_tables):
    comparison = learning.compare_forecast_models(awkward_spark, odd_tables).toArrow()
    statement = f"""
        WITH {sql.HOLDOUT}
        SELECT zone, count(*) AS n_readings, avg(abs(error)) AS mae_baseline
        FROM scored SEMI JOIN training USING (zone) GROUP BY ALL"""
    assert_same_table(comparison.select([0, 1, 2]), run_sql(statement, odd_tables))
    metrics_pdf = comparison.to_pandas().set_index("zone")
    assert list(metrics_pdf.loc[["FLAT", "NORTH", "ÉST"], "best"]) == [
        "robust",
        "learned",
        "learned",
    ]
    # A single zero outlier lowers one cell of the FLAT zone's non-robust baseline from 0.1 to 0.08.
    flat_errors = metrics_pdf.loc["FLAT", ["mae_baseline", "mae_robust", "mae_learned"]]
    assert list(flat_errors) == pytest.approx([0.02 / (9 * 24), 0, 0], abs=1e-9)


def test_quantiles_are_ordered_and_calibrated(spark, small_tables, held_out):
    pdf = align_with_holdout(
        learning.learned_load_quantiles(spark, small_tables), held_out
    )
    assert pdf["p50_mw"].between(pdf["p10_mw"], pdf["p90_mw"]).all()
    assert 0.7 <= pdf["load_mw"].between(pdf["p10_mw"], pdf["p90_mw"]).mean() <= 0.9
    model_loss = sum(pinball_loss(pdf, f"p{pct}_mw", pct / 100) for pct in (10, 50, 90))
    assert model_loss <= 0.5 * sum(
        pinball_loss(pdf, "baseline", pct / 100) for pct in (10, 50, 90)
    )


def test_forecasts_do_not_leak_load_from_last_24_hours(
    spark, odd_load_weather, tmp_path
):
    time = col("timestamp").cast("string")
    masked_df = odd_load_weather.withColumn(
        "load_mw", when(time < "2025-11-05", col("load_mw"))
    )
    model = LoadModel.fit(odd_load_weather.where(is_before(CUTOFF)), str(tmp_path))
    full_pred_df = model.predict(odd_load_weather).where(~is_before(CUTOFF))
    masked_pred_df = model.predict(masked_df, since=CUTOFF)
    assert_same_rows(
        full_pred_df.where(time < "2025-11-06").select("zone", "timestamp", "pred_mw"),
        masked_pred_df.where(time < "2025-11-06").select(
            "zone", "timestamp", "pred_mw"
        ),
    )


def test_day_ahead_forecast_matches_backtest(
    spark, odd_tables, odd_load_weather, tmp_path
):
    tables = Tables(spark, odd_tables)
    path = f"{tmp_path}/model"
    model = LoadModel.fit(odd_load_weather.where(is_before(CUTOFF)), path)
    forecast_df = predict_day_with_weather(
        tables.clean_load(), tables.provider(), "2025-11-06", path, f"{tmp_path}/out"
    )
    assert forecast_df.count() == 24 * model.profiles.zones.count()
    joined_pdf = forecast_df.join(
        model.predict(odd_load_weather), ["zone", "timestamp"]
    ).toPandas()
    assert (
        len(joined_pdf) > 48
        and (abs(joined_pdf["pred_load_mw"] - joined_pdf["pred_mw"]) <= 0.5).all()
    )


@pytest.mark.parametrize(
    "query",
    [
        learning.learned_load_forecast,
        learning.learned_load_quantiles,
        learning.forecast_day_with_weather,
        learning.predict_high_load_days,
        learning.impute_condition_codes,
    ],
)
def test_forecasts_are_finite_on_edge_case_data(awkward_spark, odd_tables, query):
    pdf = query(awkward_spark, odd_tables).drop("coco").toPandas()
    assert len(pdf) > 0 and np.isfinite(pdf.select_dtypes("number")).all(axis=None)


def test_tuning_saves_candidate_with_lowest_error(spark, odd_load_weather, tmp_path):
    candidates = [
        Hyperparameters(features=("extra_cooling",)),
        Hyperparameters(features=("recent_day",)),
    ]
    scores_df = tuning.tune_load_model(
        odd_load_weather, CUTOFF, str(tmp_path), candidates, n_folds=2
    )
    assert collect_sorted_rows(scores_df, "candidate", "n_folds", "chosen") == [
        (0, 2, False),
        (1, 2, True),
    ]
    weights = LoadModel.load(spark, str(tmp_path)).weights
    assert [name for name, weight in weights.items() if weight] == ["recent_day"]


def test_tuning_selects_single_best_default_candidate(spark, tiny_tables):
    scores_pdf = learning.tune_load_model(spark, tiny_tables).toPandas()
    assert list(scores_pdf[scores_pdf["chosen"]]["cv_error"]) == [
        scores_pdf["cv_error"].min()
    ]


def test_high_load_days_are_ranked_above_ordinary_days(spark, small_tables):
    statement = f"""
        WITH {sql.LOAD},
        days AS (
            SELECT zone, date, max(load_mw) AS peak FROM hourly GROUP BY ALL HAVING count(*) >= 20),
        limits AS (
            SELECT zone, list(peak ORDER BY peak)[ceil(0.75 * count(*))::INT] AS threshold_mw
            FROM days WHERE date < '2025-11-01' GROUP BY zone HAVING count(*) >= 14)
        SELECT zone, date, threshold_mw, peak > threshold_mw AS is_high
        FROM days JOIN limits USING (zone) WHERE date >= '2025-11-01'"""
    table = learning.predict_high_load_days(spark, small_tables).toArrow()
    assert_same_table(
        table.drop_columns("probability"), run_sql(statement, small_tables)
    )
    probability = table["probability"].to_numpy()
    is_high = table["is_high"].to_numpy()
    assert ((probability >= 0) & (probability <= 1)).all()
    assert np.mean(probability[is_high][:, None] > probability[~is_high]) >= 0.85


def test_condition_code_imputation_beats_majority_class_baseline(spark, small_tables):
    statement = f"""
        WITH {sql.WEATHER_CTES} SELECT lat, lon, timestamp AS time, coco
        FROM latest WHERE coco IS NULL OR timestamp >= '2025-11-01'"""
    table = learning.impute_condition_codes(spark, small_tables).toArrow()
    assert_same_table(table.drop_columns("pred_coco"), run_sql(statement, small_tables))
    assert table["pred_coco"].null_count == 0
    labeled_pdf = table.to_pandas().dropna()
    baseline_accuracy = labeled_pdf["coco"].value_counts(normalize=True).max()
    assert (
        np.mean(labeled_pdf["coco"] == labeled_pdf["pred_coco"])
        >= baseline_accuracy + 0.25
    )


@pytest.mark.parametrize("code", [None, 4.0])
def test_condition_code_imputation_with_at_most_one_training_label(
    spark, tmp_path, code
):
    schema = "lat double, lon double, time timestamp_ntz, issued_at timestamp_ntz, coco double"
    rows = [
        (1, 2, "2025-10-01", "2025-10-01", code),
        (1, 2, "2025-11-02", "2025-11-02", 9),
    ]
    imputed_df = impute_condition_codes(
        make_df(spark, schema, rows), CUTOFF, str(tmp_path)
    )
    assert set(collect_sorted_rows(imputed_df, "pred_coco")) == {(code,)}


def test_condition_model_retains_120_classes_and_predicts_the_rarest(spark, tmp_path):
    rows = [(0, code) for code in range(119)] * 2 + [(50, 119)]
    training_df = make_df(spark, "temp double, coco double", rows)
    model = ConditionModel.fit(training_df, str(tmp_path))
    assert model.codes == list(range(120))
    assert collect_sorted_rows(
        model.predict(training_df.where("temp = 50")), "pred_coco"
    ) == [(119,)]

"""Models beyond the baseline."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from zonewatt.functions.times import is_before
from zonewatt.jobs.predict import forecast_path, predict_day_with_weather
from zonewatt.jobs.train import save_model
from zonewatt.learning import condition_codes, donors, high_load_days, smoothing, tuning
from zonewatt.learning.comparison import compare_models
from zonewatt.learning.load_model import LoadModel, fit_error_bands, with_quantiles
from zonewatt.learning.neighbours import nearest_shapes
from zonewatt.learning.robust_profile import robust_profile
from zonewatt.learning.shapes import cluster_shapes, daily_shapes
from zonewatt.learning.temperature import MIN_READINGS
from zonewatt.operators.baseline import Baseline
from zonewatt.operators.load_weather import with_weather
from zonewatt.plans.tables import CUTOFF, FORECAST_DATE, Tables
from zonewatt.schemas import READING_COLUMNS
from zonewatt.sources.zone_buckets import ZoneBuckets


def train_robust_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a weekly profile, excluding meter spikes that would distort the means."""
    tables = Tables(spark, data_dir)
    return save_model(
        robust_profile(tables.clean_load()), tables.output("model.parquet")
    )


def smoothed_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast a day with seasonal exponential smoothing, which tracks recent level shifts."""
    return smoothing.smoothed_forecast(
        Tables(spark, data_dir).hourly_load(), FORECAST_DATE
    )


def similar_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each zone's five nearest neighbours by daily load shape, as imputation donors."""
    return nearest_shapes(daily_shapes(Tables(spark, data_dir).clean_load()))


def forecast_from_donors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast hours with no history using similar zones, scaled to the target zone's load."""
    return donors.forecast_from_donors(
        Tables(spark, data_dir).clean_load(), FORECAST_DATE
    )


def cluster_load_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into five clusters by daily load shape."""
    return cluster_shapes(daily_shapes(Tables(spark, data_dir).clean_load()))


def _build_load_temp_buckets(tables: Tables) -> ZoneBuckets:
    buckets = ZoneBuckets.of_shuffled(tables.clean_load(by_zone=True))
    readings = with_weather(
        buckets.rows, tables.observations(), tables.zones(), by_zone=buckets.is_bucketed
    )
    return replace(
        buckets, rows=buckets.store(readings.select(*READING_COLUMNS, "temp"))
    )


def _get_load_with_temp(tables: Tables) -> DataFrame:
    return _build_load_temp_buckets(tables).rows


def _forecast_holdout(model: LoadModel, readings: DataFrame) -> DataFrame:
    """Forecast the holdout period for zones with at least two weeks of training readings."""
    return model.predict(readings, since=CUTOFF).filter(
        col("n_training") >= MIN_READINGS
    )


def learned_load_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast a holdout month with both the weather-aware model and the baseline."""
    tables = Tables(spark, data_dir)
    buckets = _build_load_temp_buckets(tables)
    training = buckets.rows.filter(is_before(CUTOFF))
    model = LoadModel.fit(training, tables.output("load_model"))
    predictions = _forecast_holdout(model, buckets.rows).withColumnRenamed(
        "pred_mw", "learned_mw"
    )
    with_baseline = Baseline.fit(training, buckets.store).predict(predictions)
    return with_baseline.select(
        *READING_COLUMNS,
        col("pred_mw").alias("baseline_mw"),
        col("learned_mw").alias("pred_mw")
    )


def learned_load_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return P10, P50 and P90 forecasts for a holdout month, for reserve planning."""
    tables = Tables(spark, data_dir)
    readings = _get_load_with_temp(tables)
    path = tables.output("load_model")
    training = readings.filter(is_before(CUTOFF))
    model = LoadModel.fit(training, path)
    bands = fit_error_bands(model.predict(training), path)
    quantiles = with_quantiles(_forecast_holdout(model, readings), bands)
    return quantiles.select(*READING_COLUMNS, "p10_mw", "p50_mw", "p90_mw")


def explain_load_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each prediction into additive calendar, recent load and weather contributions."""
    tables = Tables(spark, data_dir)
    readings = _get_load_with_temp(tables)
    model = LoadModel.fit(
        readings.filter(is_before(CUTOFF)), tables.output("load_model")
    )
    contribution_columns = ("calendar_mw", "recent_load_mw", "weather_mw")
    return _forecast_holdout(model, readings).select(
        *READING_COLUMNS, "pred_mw", *contribution_columns
    )


def forecast_day_with_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the day after the last readings from recent load and that day's weather."""
    tables = Tables(spark, data_dir)
    readings = _get_load_with_temp(tables)
    model_path = tables.output("load_model")
    LoadModel.fit(readings.filter(is_before(FORECAST_DATE)), model_path)
    out_path = forecast_path(FORECAST_DATE, tables.output("predictions"))
    load = readings.select(*READING_COLUMNS)
    return predict_day_with_weather(
        load, tables.provider(), FORECAST_DATE, model_path, out_path
    )


def compare_forecast_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the best model per zone (baseline, robust or learned) on a holdout month."""
    buckets = _build_load_temp_buckets(Tables(spark, data_dir))
    return compare_models(buckets.rows, CUTOFF, buckets.store)


def tune_load_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune load model hyperparameters with time-based validation, then refit and save the best."""
    tables = Tables(spark, data_dir)
    return tuning.tune_load_model(
        _get_load_with_temp(tables), CUTOFF, tables.output("load_model")
    )


def predict_high_load_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each zone's probability of an unusually high daily peak, for demand-response alerts."""
    tables = Tables(spark, data_dir)
    path = tables.output("high_load_model")
    return high_load_days.predict_high_load_days(
        _get_load_with_temp(tables), CUTOFF, path
    )


def impute_condition_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the weather condition code from other measurements for locations that report none."""
    tables = Tables(spark, data_dir)
    path = tables.output("condition_model")
    return condition_codes.impute_condition_codes(tables.observations(), CUTOFF, path)

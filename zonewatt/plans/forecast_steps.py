"""Individual training and forecasting steps, for tracing how a forecast is computed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from zonewatt.functions import numbers, times
from zonewatt.jobs.predict import forecast_path, predict_day, read_forecast
from zonewatt.jobs.train import load_model, save_model
from zonewatt.operators import baseline
from zonewatt.operators.forecast import expand_to_hours, expand_to_dates
from zonewatt.operators.forecast_requests import (
    ANSWER_ORDER,
    ForecastRequestHandler,
    parse_requests,
)
from zonewatt.operators.ranking import with_global_row_number
from zonewatt.plans import shared_sql as sql
from zonewatt.plans.tables import FORECAST_DATE, Tables

_GRID_COLUMNS = ("date", "zone", "timestamp")


def weekly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the clean load per zone, weekday and hour, without saving the result."""
    return baseline.weekly_profile(Tables(spark, data_dir).clean_load())


WEEKLY_PROFILE_SQL = f"WITH {sql.MODEL} SELECT * FROM cells"


def sink_profile_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the weekly profile to Parquet, overwriting any existing model, and read it back."""
    path = Tables(spark, data_dir).output("model.parquet")
    return save_model(weekly_profile(spark, data_dir), path)


SINK_PROFILE_PARQUET_SQL = WEEKLY_PROFILE_SQL


def scan_profile_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a saved model with the same validation that every forecast job applies."""
    return load_model(spark, Tables(spark, data_dir).trained_model()).cells


SCAN_PROFILE_PARQUET_SQL = WEEKLY_PROFILE_SQL


def distinct_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the zones that a forecast covers by default."""
    return weekly_profile(spark, data_dir).select("zone").distinct()


DISTINCT_ZONES_SQL = f"WITH {sql.MODEL} SELECT DISTINCT zone FROM cells"


def zone_hour_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the tier 2 fallback: the unweighted mean of weekday means per zone and hour."""
    means = baseline.fallback_means(weekly_profile(spark, data_dir)).filter(
        col("tier") == 2
    )
    return means.select("zone", "hour", col("fallback_mw").alias("fallback_zone_hour"))


ZONE_HOUR_FALLBACK_SQL = f"WITH {sql.MODEL} SELECT * FROM zone_hours"


def hour_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the tier 3 fallback: the unweighted mean of all model cells per hour."""
    means = baseline.fallback_means(weekly_profile(spark, data_dir)).filter(
        col("tier") == 3
    )
    return means.select("hour", col("fallback_mw").alias("fallback_hour"))


HOUR_FALLBACK_SQL = f"WITH {sql.MODEL} SELECT * FROM grid_hours"


def forecast_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the forecast grid: 24 hourly rows per zone."""
    return expand_to_hours(
        expand_to_dates(distinct_zones(spark, data_dir), [FORECAST_DATE])
    ).select(*_GRID_COLUMNS)


FORECAST_GRID_SQL = f"WITH {sql.FORECAST} SELECT date, zone, timestamp FROM forecast"


def _get_model_and_grid(
    spark: SparkSession, data_dir: str
) -> tuple[baseline.Baseline, DataFrame]:
    model = baseline.Baseline.fit(Tables(spark, data_dir).clean_load())
    return model, expand_to_hours(
        expand_to_dates(model.zones(), [FORECAST_DATE])
    ).select(*_GRID_COLUMNS)


def lookup_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up tier 1 for every forecast row, or null if the model has no matching cell."""
    model, grid = _get_model_and_grid(spark, data_dir)
    return model.with_tiers(grid).select(*_GRID_COLUMNS, "load_mean")


LOOKUP_EXACT_SQL = (
    f"WITH {sql.FORECAST} SELECT date, zone, timestamp, load_mean FROM forecast"
)


def lookup_zone_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up tier 2 for every forecast row, or null if the zone has no data for that hour."""
    model, grid = _get_model_and_grid(spark, data_dir)
    return model.with_tiers(grid).select(*_GRID_COLUMNS, "fallback_zone_hour")


LOOKUP_ZONE_HOUR_SQL = f"""
WITH {sql.FORECAST} SELECT date, zone, timestamp, fallback_zone_hour FROM forecast
"""


def lookup_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up tier 3 for every forecast row."""
    model, grid = _get_model_and_grid(spark, data_dir)
    return model.with_tiers(grid).select(*_GRID_COLUMNS, "fallback_hour")


LOOKUP_HOUR_SQL = (
    f"WITH {sql.FORECAST} SELECT date, zone, timestamp, fallback_hour FROM forecast"
)


def fallback_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unrounded prediction from the first non-null tier for every forecast row."""
    model, grid = _get_model_and_grid(spark, data_dir)
    return model.require_all_hours().predict(grid)


FALLBACK_CASCADE_SQL = f"""
WITH {sql.FORECAST} SELECT date, zone, timestamp, pred_mw, tier FROM forecast
"""


def round_half_even(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round each model cell's mean load to whole megawatts using half-even rounding."""
    rounded_mw = numbers.round_half_even(col("load_mean"))
    return weekly_profile(spark, data_dir).withColumn("pred_load_mw", rounded_mw)


ROUND_HALF_EVEN_SQL = f"""
WITH {sql.MODEL} SELECT *, {sql.half_to_even("load_mean")} AS pred_load_mw FROM cells
"""


def sink_forecast_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a day's forecast under its ``MM-DD`` name and read the CSV back."""
    tables = Tables(spark, data_dir)
    path = forecast_path(FORECAST_DATE, tables.output("predictions"))
    predict_day(spark, FORECAST_DATE, tables.trained_model(), out_path=path)
    return read_forecast(spark, path)


SINK_FORECAST_CSV_SQL = f"""
WITH {sql.FORECAST} SELECT date, zone, timestamp, pred_load_mw FROM forecast
"""


def forecast_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number all response rows in output order: by request, zone list position and hour."""
    tables = Tables(spark, data_dir)
    handler = ForecastRequestHandler(baseline.Baseline.fit(tables.clean_load()))
    responses = handler.answer(parse_requests(tables.read("forecast_requests")))
    return with_global_row_number(responses, ANSWER_ORDER)


FORECAST_ORDER_SQL = f"""
WITH {sql.ANSWERS}
SELECT row_number() OVER (ORDER BY request_id, request_pos, timestamp) AS position, * FROM answers
"""


def _get_requested_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = parse_requests(Tables(spark, data_dir).read("forecast_requests"))
    return requests.select("request_id", "date").dropna()


def hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand every requested date to 24 hourly rows, even on DST transition days."""
    return expand_to_hours(_get_requested_dates(spark, data_dir))


HOURLY_SERIES_SQL = f"""
WITH {sql.REQUESTS}
SELECT request_id, date, timestamp FROM {sql.every_hour_of("requests")} WHERE date IS NOT NULL
"""


def date_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format every requested date as the labels used in forecast and weather output paths."""
    date = col("date")
    labels = {
        "day_label": times.day_label(date),
        "iso_label": date.cast("string"),
        "month_label": times.month_label(date),
    }
    return _get_requested_dates(spark, data_dir).withColumns(labels)


DATE_LABELS_SQL = f"""
WITH {sql.REQUESTS}
SELECT request_id, date, strftime(date, '%m-%d') AS day_label,
    strftime(date, '%Y-%m-%d') AS iso_label, lower(strftime(date, '%Y_%b')) AS month_label
FROM requests WHERE date IS NOT NULL
"""

"""Generate forecasts from a saved model and write them as CSV."""

import datetime as dt
from collections.abc import Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from zonewatt.functions.numbers import round_half_even
from zonewatt.functions.times import DateRange, as_date, date_literal
from zonewatt.jobs.train import DEFAULT_MODEL_PATH, load_model
from zonewatt.jobs.weather import Provider
from zonewatt.learning.load_model import RECENT_LOAD_DAYS, LoadModel
from zonewatt.operators.columns import union_by_name
from zonewatt.operators.forecast import (
    FORECAST_COLUMNS,
    forecast_all_zones,
    forecast_days,
    expand_to_hours,
    expand_to_dates,
)
from zonewatt.operators.forecast_requests import (
    ANSWER_ORDER,
    ForecastRequestHandler,
    parse_requests,
)
from zonewatt.operators.load_weather import with_weather
from zonewatt.operators.weather import filter_by_date_range
from zonewatt.reporting import log, log_row_preview
from zonewatt.schemas import FORECAST_SCHEMA, READING_COLUMNS, ZONE_TIME_KEY
from zonewatt.session import run_concurrently
from zonewatt.sources.csv_tables import read_csv, write_csv
from zonewatt.sources.zone_buckets import ZoneBuckets
from zonewatt.workspace import materialize, save_parquet

DEFAULT_FORECAST_FOLDER = "predictions"


def forecast_path(date: dt.date, folder: str = DEFAULT_FORECAST_FOLDER) -> str:
    """Return a date's output path. It omits the year, so next year's forecast overwrites it."""
    return f"{folder}/{date:%m-%d}.csv"


def read_forecast(spark: SparkSession, path: str) -> DataFrame:
    """Read a forecast CSV."""
    return read_csv(spark, path, FORECAST_SCHEMA, multiline=True).fillna({"zone": ""})


def predict_day(
    spark: SparkSession,
    date: dt.date | str,
    model_path: str = DEFAULT_MODEL_PATH,
    zones: Sequence[str] | None = None,
    out_path: str | None = None,
) -> DataFrame:
    """Write the hourly forecast for one date, by default to ``predictions/MM-DD.csv``.

    If ``zones`` is omitted, all model zones are written in sorted order. Otherwise the given order,
    duplicates and case are preserved. The returned DataFrame also includes the fallback ``tier``.
    """
    date = as_date(date)
    model = load_model(spark, model_path)
    if zones is None:
        target_zones = model.zones()
        sort_keys = ZONE_TIME_KEY
    else:
        positions = pa.array(range(len(zones)), pa.int32())
        zone_table = pa.table(
            {"request_pos": positions, "zone": pa.array(zones, pa.string())}
        )
        target_zones = spark.createDataFrame(zone_table)
        sort_keys = ("request_pos", "timestamp")

    forecast = materialize(forecast_days(model, expand_to_dates(target_zones, [date])))
    out_path = out_path or forecast_path(date)
    write_csv(forecast.orderBy(*sort_keys).select(*FORECAST_COLUMNS), out_path)
    log.info("Wrote %d forecast rows to %s", forecast.count(), out_path)
    return forecast.select(*FORECAST_COLUMNS, "tier")


def predict_days(
    spark: SparkSession,
    date_range: DateRange,
    model_path: str = DEFAULT_MODEL_PATH,
    folder: str = DEFAULT_FORECAST_FOLDER,
) -> DataFrame:
    """Forecast a date range in one batch, overwriting only the outputs for those dates."""
    dates_by_path = {forecast_path(date, folder): date for date in date_range.dates()}
    if not 0 < len(date_range.dates()) == len(dates_by_path):
        raise ValueError(
            f"The dates {date_range} must be at least a day and at most a year"
        )
    forecast = materialize(
        forecast_all_zones(load_model(spark, model_path), date_range.dates())
    )

    def write(path: str, date: dt.date) -> None:
        day_forecast = forecast.filter(col("date") == date_literal(date))
        write_csv(day_forecast.select(*FORECAST_COLUMNS).orderBy(*ZONE_TIME_KEY), path)

    run_concurrently(
        spark, *(partial(write, path, date) for path, date in dates_by_path.items())
    )
    log.info("Wrote forecasts for %s to %s", date_range, folder)
    return forecast


def predict_day_with_weather(
    load: DataFrame,
    provider: Provider,
    date: dt.date | str,
    model_path: str,
    out_path: str,
) -> DataFrame:
    """Write one date's forecast from a saved :class:`LoadModel`, in the baseline output schema.

    Only load from the preceding days is read. The provider supplies the weather forecast for the
    date; zones without one fall back to their typical weather.
    """
    date = as_date(date)
    one_day = dt.timedelta(days=1)
    model = LoadModel.load(load.sparkSession, model_path)
    lookback = DateRange(date - RECENT_LOAD_DAYS * one_day, date - one_day)
    targets = expand_to_hours(expand_to_dates(model.profiles.zones, [date])).select(
        *ZONE_TIME_KEY
    )
    recent_load = load.filter(lookback.contains(col("timestamp")))
    # The evening of the forecast date falls on the next day in the weather data's time zone.
    weather = filter_by_date_range(
        provider.observations, DateRange(lookback.first, date + one_day)
    )
    buckets = ZoneBuckets.of(
        union_by_name([recent_load.select(*READING_COLUMNS), targets])
    )
    load_weather = with_weather(
        buckets.rows, weather, provider.zones, by_zone=buckets.is_bucketed
    )
    load_weather = buckets.store(load_weather.select(*READING_COLUMNS, "temp"))
    forecast = model.predict(load_weather, since=date).withColumns(
        {"date": date_literal(date), "pred_load_mw": round_half_even(col("pred_mw"))}
    )
    write_csv(forecast.select(*FORECAST_COLUMNS).orderBy(*ZONE_TIME_KEY), out_path)
    return read_forecast(load.sparkSession, out_path)


def serve_forecast_requests(
    requests: DataFrame, model_path: str, out_path: str
) -> DataFrame:
    """Write the forecasts for a table of requests in request order.

    IDs of requests with an invalid date are written to ``<out_path>_rejected``.
    """
    handler = ForecastRequestHandler(load_model(requests.sparkSession, model_path))
    parsed = materialize(parse_requests(requests))
    invalid_request_ids = parsed.filter(col("date").isNull()).select("request_id")
    rejected = save_parquet(invalid_request_ids, f"{out_path.rstrip('/')}_rejected")
    log_row_preview("Requests with an invalid date", rejected)
    responses = materialize(handler.answer(parsed))
    write_csv(responses.orderBy(*ANSWER_ORDER), out_path)
    return responses

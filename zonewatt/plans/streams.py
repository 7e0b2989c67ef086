"""Streaming queries that replay the input tables in batches, with restarts between batches."""

from pyspark.sql import DataFrame, SparkSession

from zonewatt import schemas
from zonewatt.functions.times import is_before
from zonewatt.jobs.train import load_model
from zonewatt.operators.baseline import Baseline
from zonewatt.operators.periods import summarize_periods
from zonewatt.plans import shared_sql as sql
from zonewatt.plans.tables import CUTOFF, Tables
from zonewatt.streaming.forecasts import ForecastAlerts, ForecastService
from zonewatt.streaming.load import (
    DailyLoad,
    LoadIngest,
    ModelUpdater,
    ReportingSessions,
)
from zonewatt.streaming.pairing import LoadWeatherJoin
from zonewatt.streaming.replay import RecordedFeed, replay
from zonewatt.streaming.weather import LatestWeather, PeriodRouter, WeatherWindows

_IS_LATE = "received_at > timestamp + INTERVAL 48 HOUR"


def _load_feed(tables: Tables) -> RecordedFeed:
    return RecordedFeed(tables.raw_load(), schemas.RAW_LOAD_SCHEMA, "received_at")


def _weather_feed(tables: Tables) -> RecordedFeed:
    return RecordedFeed(tables.observations(), schemas.OBSERVATION_SCHEMA, "issued_at")


def stream_ingest_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the clean load table, matching the result of a full batch ingest."""
    tables = Tables(spark, data_dir)
    return replay(LoadIngest(spark, tables.output("ingest")), _load_feed(tables))


STREAM_INGEST_LOAD_SQL = f"""
WITH {sql.LOAD} SELECT zone, timestamp, load_mw, file_path, line_no FROM readings
"""


def stream_model_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the baseline model so that forecasts never wait for retraining."""
    tables = Tables(spark, data_dir)
    return replay(ModelUpdater(spark, tables.output("model")), _load_feed(tables))


STREAM_MODEL_UPDATE_SQL = f"""
WITH {sql.LOAD}
SELECT zone, day_of_week, hour, count(*) AS n_readings, avg(load_mw) AS load_mean
FROM readings GROUP BY ALL
"""


def stream_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily load totals per zone, counting records over 48 hours late separately."""
    tables = Tables(spark, data_dir)
    return replay(DailyLoad(spark, tables.output("daily_load")), _load_feed(tables))


STREAM_DAILY_LOAD_SQL = f"""
WITH {sql.LOAD},
judged AS (
    SELECT *, {_IS_LATE} AS late,
        row_number() OVER (PARTITION BY zone, timestamp, late ORDER BY turn) = 1 AND NOT late
            AS kept
    FROM lines WHERE {sql.ON_THE_HOUR})
SELECT zone, timestamp::DATE AS date, count_if(kept)::INT AS n_hours,
    sum(load_mw) FILTER (kept) AS energy_mwh, max(load_mw) FILTER (kept) AS peak_mw,
    count(*) FILTER (late) AS n_late
FROM judged GROUP BY ALL
"""


def stream_reporting_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each zone's readings, merging sessions when late records close a gap."""
    tables = Tables(spark, data_dir)
    return replay(
        ReportingSessions(spark, tables.output("sessions")), _load_feed(tables)
    )


STREAM_REPORTING_SESSIONS_SQL = f"""
WITH {sql.LOAD},
marked AS (
    SELECT zone, timestamp, count(*) AS n,
        timestamp > lag(timestamp) OVER (PARTITION BY zone ORDER BY timestamp) + INTERVAL 3 HOUR
            AS opens
    FROM lines GROUP BY zone, timestamp),
numbered AS (
    SELECT *, sum(if(opens, 1, 0)) OVER (PARTITION BY zone ORDER BY timestamp) AS session_no
    FROM marked)
SELECT zone, min(timestamp) AS session_start, max(timestamp) AS session_end,
    sum(n)::BIGINT AS n_lines
FROM numbered GROUP BY zone, session_no
"""


def stream_forecast_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert when an incoming reading deviates from the forecast by more than 30%."""
    tables = Tables(spark, data_dir)
    model = Baseline.fit(tables.clean_load().filter(is_before(CUTOFF)))
    return replay(
        ForecastAlerts(spark, tables.output("alerts"), model, CUTOFF),
        _load_feed(tables),
    )


STREAM_FORECAST_ALERTS_SQL = f"""
WITH {sql.HOLDOUT}
SELECT file_path, line_no, zone, timestamp, load_mw, pred_mw, tier FROM {sql.predicted("lines")}
WHERE timestamp >= '2025-11-01' AND abs(load_mw - pred_mw) > 0.3 * abs(pred_mw)
"""


def stream_forecast_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve forecast requests as they arrive, deduplicating retries."""
    tables = Tables(spark, data_dir)
    model = load_model(spark, tables.trained_model())
    requests_df = tables.read("forecast_requests")
    feed = RecordedFeed(requests_df, schemas.FORECAST_REQUEST_SCHEMA, "requested_at")
    return replay(ForecastService(spark, tables.output("forecasts"), model), feed)


STREAM_FORECAST_REQUESTS_SQL = f"""
WITH {sql.ANSWERS}
SELECT request_id,
    CASE WHEN requests.date IS NULL THEN 'bad_date'
        WHEN count(tier) = 0 THEN 'no_zones' ELSE 'served' END AS status,
    count(tier) AS n_rows, count(*) FILTER (tier = 2) AS n_tier2,
    count(*) FILTER (tier = 3) AS n_tier3
FROM requests LEFT JOIN answers USING (request_id) GROUP BY request_id, requests.date
"""


def stream_weather_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route incoming weather rows to period partitions with exactly-once semantics."""
    tables = Tables(spark, data_dir)
    feed = RecordedFeed(tables.read("weather_archive"), schemas.ARCHIVE_SCHEMA)
    return summarize_periods(
        replay(PeriodRouter(spark, tables.output("weather")), feed)
    )


STREAM_WEATHER_PERIODS_SQL = f"""
WITH {sql.ARCHIVE_CTES} SELECT period, {sql.COVERAGE_AGGS} FROM routed GROUP BY period
"""


def stream_latest_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest weather record per zone as observations and revisions arrive."""
    tables = Tables(spark, data_dir)
    job = LatestWeather(spark, tables.output("latest_weather"), tables.zones())
    return replay(job, _weather_feed(tables))


STREAM_LATEST_WEATHER_SQL = f"""
WITH {sql.WEATHER_CTES}
SELECT * FROM current_weather QUALIFY timestamp = max(timestamp) OVER (PARTITION BY zone)
"""


def stream_weather_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate min/max temperature and precipitation per point over sliding 24-hour windows."""
    tables = Tables(spark, data_dir)
    return replay(
        WeatherWindows(spark, tables.output("windows")), _weather_feed(tables)
    )


STREAM_WEATHER_WINDOWS_SQL = f"""
WITH {sql.WEATHER_CTES},
members AS (
    SELECT *,
        time_bucket(INTERVAL 6 HOUR, timestamp) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM latest)
SELECT lat, lon, window_start, count(*)::INT AS n_hours,
    min(temp) FILTER (abs(temp) <= 60) AS min_temp, max(temp) FILTER (abs(temp) <= 60) AS max_temp,
    sum(prcp) FILTER (isfinite(prcp) AND prcp >= 0) AS prcp_sum
FROM members GROUP BY ALL
"""


def stream_load_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the load and weather streams on zone and hour."""
    tables = Tables(spark, data_dir)
    job = LoadWeatherJoin(tables.session, tables.output("pairs"), tables.zones())
    return replay(job, _load_feed(tables), _weather_feed(tables))


STREAM_LOAD_WEATHER_SQL = f"""
WITH {sql.LOAD}, {sql.WEATHER_CTES},
punctual AS (
    SELECT *, date_trunc('hour', {sql.to_utc("timestamp")}) AS hour_utc
    FROM lines JOIN points USING (zone) WHERE NOT {_IS_LATE}),
versions AS (
    SELECT DISTINCT lat, lon, timestamp AS hour_utc, issued_at, temp
    FROM observations WHERE issued_at <= timestamp + INTERVAL 48 HOUR)
SELECT file_path, line_no, zone, timestamp, load_mw, issued_at, temp
FROM punctual JOIN versions USING (lat, lon, hour_utc)
"""

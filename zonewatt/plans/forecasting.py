"""Training the baseline model and forecasting from it."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from zonewatt.functions.times import DateRange
from zonewatt.jobs.predict import (
    serve_forecast_requests,
    forecast_path,
    predict_day,
    predict_days,
)
from zonewatt.jobs.train import IncrementalModel, train
from zonewatt.operators import baseline, served_forecasts
from zonewatt.operators.forecast import (
    summarize_daily_peaks,
    forecast_all_zones,
    with_prediction_intervals,
)
from zonewatt.operators.forecast_requests import (
    validate_requested_zones,
    parse_requests,
)
from zonewatt.operators.load import valid_lines
from zonewatt.plans import shared_sql as sql
from zonewatt.plans.tables import FORECAST_DATE, Tables
from zonewatt.workspace import materialize


def train_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the baseline: mean load per zone, weekday and hour over all history."""
    tables = Tables(spark, data_dir)
    return train(tables.raw_load(), tables.output("model.parquet"))


TRAIN_BASELINE_SQL = f"WITH {sql.MODEL} SELECT * FROM cells"


def retrain_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update a saved model using only its own state and newly received lines."""
    tables = Tables(spark, data_dir)
    history, increment = tables.history_and_increment()
    model = IncrementalModel(spark, tables.output("incremental_model"))
    model.rebuild(valid_lines(history))
    model.update(valid_lines(increment))
    return model.read()


RETRAIN_INCREMENTAL_SQL = f"""
WITH {sql.LOAD},
earlier AS (
    WITH {sql.load_ctes("(FROM load_readings WHERE received_at < '2025-11-01')")}
    SELECT zone, day_of_week, hour, avg(load_mw) AS previous_mean FROM readings GROUP BY ALL)
SELECT zone, day_of_week, hour, avg(load_mw) AS load_mean, count(*) AS n_readings, previous_mean
FROM readings LEFT JOIN earlier USING (zone, day_of_week, hour) GROUP BY ALL
"""


def forecast_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast one day's hourly load per zone from the saved model and write it to CSV."""
    tables = Tables(spark, data_dir)
    out_path = forecast_path(FORECAST_DATE, tables.output("predictions"))
    return predict_day(spark, FORECAST_DATE, tables.trained_model(), out_path=out_path)


FORECAST_DAY_SQL = f"""
WITH {sql.FORECAST} SELECT date, zone, timestamp, pred_load_mw, tier FROM forecast
"""


def forecast_week_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast a week in one run and return each zone's daily energy, peak and peak hour."""
    tables = Tables(spark, data_dir)
    week = DateRange(FORECAST_DATE, FORECAST_DATE + dt.timedelta(days=6))
    forecast = predict_days(
        spark, week, tables.trained_model(), tables.output("predictions")
    )
    return summarize_daily_peaks(forecast)


FORECAST_WEEK_PEAKS_SQL = f"""
WITH {sql.MODEL},
zone_days AS (SELECT DISTINCT zone, DATE '2025-11-12' + unnest(range(7))::INT AS date FROM cells),
week AS (
    SELECT *, max(pred_mw) OVER (PARTITION BY zone, date) AS peak_mw
    FROM {sql.predicted(sql.every_hour_of("zone_days"))})
SELECT zone, date, sum(pred_mw) AS energy_mwh, peak_mw,
    (min(hour(timestamp)) FILTER (pred_mw >= peak_mw - 1e-6))::INT AS peak_hour,
    count_if(tier > 1)::INT AS n_fallback
FROM week GROUP BY ALL
"""


def forecast_requested_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve each forecast request in the table once, using its own date and zone list."""
    tables = Tables(spark, data_dir)
    requests = tables.read("forecast_requests")
    return serve_forecast_requests(
        requests, tables.trained_model(), tables.output("answers.csv")
    )


FORECAST_REQUESTED_ZONES_SQL = f"WITH {sql.ANSWERS} SELECT * FROM answers"


def parse_zone_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode requested zone lists and flag the zones that would use the all-zone fallback."""
    tables = Tables(spark, data_dir)
    known_zones = tables.valid_lines().select("zone").distinct()
    return validate_requested_zones(
        parse_requests(tables.read("forecast_requests")), known_zones
    )


PARSE_ZONE_REQUESTS_SQL = f"""
WITH {sql.MODEL}, {sql.REQUESTS}
SELECT request_id, request_pos, zone,
    CASE WHEN zone IN (SELECT zone FROM cells) THEN 'known'
        WHEN upper(zone) IN (SELECT zone FROM cells) THEN 'wrong_case' ELSE 'unknown' END AS status,
    row_number() OVER (PARTITION BY request_id, zone ORDER BY request_pos) > 1 AS repeated
FROM listed
"""


def forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add an 80% prediction interval to each hourly forecast, based on the zone's residuals."""
    load = materialize(Tables(spark, data_dir).clean_load())
    return with_prediction_intervals(
        forecast_all_zones(baseline.Baseline.fit(load), [FORECAST_DATE]), load
    )


FORECAST_INTERVALS_SQL = f"""
WITH {sql.FORECAST},
residuals AS (
    SELECT zone, load_mw - avg(load_mw) OVER (
        PARTITION BY zone, day_of_week, hour ORDER BY timestamp
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW) AS residual
    FROM readings),
bands AS (
    SELECT zone, list(residual ORDER BY residual) AS ascending, count(*) AS n
    FROM residuals WHERE residual IS NOT NULL GROUP BY ALL HAVING n >= 10)
SELECT zone, timestamp, pred_mw, pred_mw + ascending[ceil(n / 10)::INT] AS low_mw,
    pred_mw + ascending[ceil(9 * n / 10)::INT] AS high_mw
FROM forecast LEFT JOIN bands USING (zone)
"""


def fallback_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tier 2 and tier 3 fallback means used when a model cell is missing."""
    return baseline.fallback_means(
        baseline.weekly_profile(Tables(spark, data_dir).clean_load())
    )


FALLBACK_MEANS_SQL = f"""
WITH {sql.MODEL}
SELECT 2 AS tier, zone, hour, fallback_zone_hour AS fallback_mw FROM zone_hours
UNION ALL
SELECT 3, NULL, hour, fallback_hour FROM grid_hours
"""


def model_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hours of the week covered by each fallback tier, per zone in the model."""
    return baseline.model_coverage(Tables(spark, data_dir).clean_load())


MODEL_COVERAGE_SQL = f"""
WITH {sql.LOAD}
SELECT zone, count(*) AS n_readings, max(timestamp) AS last_ts,
    count(DISTINCT (day_of_week, hour))::INT AS n_tier1,
    (7 * count(DISTINCT hour) - n_tier1)::INT AS n_tier2, 168 - n_tier1 - n_tier2 AS n_tier3
FROM readings GROUP BY zone
"""


def audit_served_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each served forecast, alongside the current forecast and the actual load."""
    tables = Tables(spark, data_dir)
    requests = tables.read("forecast_requests")
    return served_forecasts.audit_served_forecasts(requests, tables.valid_lines())


AUDIT_SERVED_FORECASTS_SQL = f"""
WITH {sql.ANSWERS},
asked AS (SELECT DISTINCT request_id, requested_at::DATE AS night FROM forecast_requests),
known AS (
    SELECT * FROM lines JOIN (SELECT DISTINCT night FROM asked) ON received_at < night
    QUALIFY turn = min(turn) OVER (PARTITION BY night, zone, timestamp)),
one AS (
    SELECT night, zone, isodow(timestamp) AS weekday, hour(timestamp) AS hour, avg(load_mw) AS t1
    FROM known GROUP BY ALL),
two AS (SELECT night, zone, hour, avg(t1) AS t2 FROM one GROUP BY ALL),
three AS (SELECT night, hour, avg(t1) AS t3 FROM one GROUP BY ALL)
SELECT request_id, request_pos, zone, timestamp,
    {sql.half_to_even("coalesce(t1, t2, t3)")} AS served_mw,
    CASE WHEN t1 NOTNULL THEN 1 WHEN t2 NOTNULL THEN 2 WHEN t3 NOTNULL THEN 3 END AS tier,
    pred_load_mw AS current_mw, load_mw
FROM (SELECT *, isodow(timestamp) AS weekday, hour(timestamp) AS hour FROM answers)
JOIN asked USING (request_id)
LEFT JOIN one USING (night, zone, weekday, hour)
LEFT JOIN two USING (night, zone, hour)
LEFT JOIN three USING (night, hour)
LEFT JOIN clean USING (zone, timestamp)
"""

"""Queries that backtest the baseline model on held-out readings."""

from pyspark.sql import DataFrame, SparkSession

from zonewatt.operators import backtests
from zonewatt.operators.sketches import estimate_error_quantiles
from zonewatt.plans import shared_sql as sql
from zonewatt.plans.tables import CUTOFF, Tables


def backtest_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the baseline's error on a held-out month, per zone and fallback tier."""
    model, holdout = backtests.train_with_holdout(
        Tables(spark, data_dir).clean_load(), CUTOFF
    )
    return backtests.summarize_errors_by_zone(backtests.score(model, holdout))


BACKTEST_HOLDOUT_SQL = f"""
WITH {sql.HOLDOUT}
SELECT zone, tier, count(*) AS n_readings, avg(error) AS bias, avg(abs(error)) AS mae,
    sqrt(avg(error * error)) AS rmse, avg(abs(error / nullif(load_mw, 0))) AS mape
FROM scored GROUP BY ALL
"""


def backtest_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the baseline predicts each zone's peak hour on held-out days."""
    model, holdout = backtests.train_with_holdout(
        Tables(spark, data_dir).clean_load(), CUTOFF
    )
    return backtests.evaluate_peak_hours(model, holdout)


BACKTEST_PEAK_HOURS_SQL = f"""
WITH {sql.HOLDOUT},
peaked AS (
    SELECT *, max(load_mw) OVER zone_day AS actual_peak, max(pred_mw) OVER zone_day AS pred_peak
    FROM scored WHERE {sql.ON_THE_HOUR} WINDOW zone_day AS (PARTITION BY zone, date))
SELECT zone, date, min(hour) FILTER (load_mw = actual_peak) AS actual_hour,
    actual_peak AS actual_mw, min(hour) FILTER (peaked.pred_mw >= pred_peak - 1e-6) AS pred_hour,
    pred_peak AS pred_mw, abs(actual_hour - pred_hour) <= 1 AS hit
FROM peaked GROUP BY zone, date, actual_peak, pred_peak HAVING count(*) = 24
"""


def backtest_rolling_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each day's error as if the model had been retrained on all days before it."""
    return backtests.rolling_origin_errors(Tables(spark, data_dir).clean_load())


BACKTEST_ROLLING_ORIGIN_SQL = f"""
WITH {sql.LOAD},
origins AS (SELECT DISTINCT date, hour FROM readings),
cells AS (
    SELECT o.date, r.zone, r.day_of_week, r.hour, avg(load_mw) AS exact_mw
    FROM origins o JOIN readings r ON r.hour = o.hour AND r.date < o.date GROUP BY ALL),
zone_hours AS (SELECT date, zone, hour, avg(exact_mw) AS zone_mw FROM cells GROUP BY ALL),
grid_hours AS (SELECT date, hour, avg(exact_mw) AS grid_mw FROM cells GROUP BY ALL),
scored AS (
    SELECT date, coalesce(exact_mw, zone_mw, grid_mw) - load_mw AS error,
        CASE WHEN exact_mw IS NOT NULL THEN 1 WHEN zone_mw IS NOT NULL THEN 2 ELSE 3 END AS tier
    FROM readings JOIN grid_hours USING (date, hour)
    LEFT JOIN zone_hours USING (date, zone, hour)
    LEFT JOIN cells USING (date, zone, day_of_week, hour))
SELECT date, tier, count(*) AS n_readings, avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse
FROM scored GROUP BY ALL
"""


def choose_history_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each zone's best training window: all history, last four weeks or last week."""
    return backtests.compare_history_lengths(
        Tables(spark, data_dir).clean_load(), CUTOFF
    )


CHOOSE_HISTORY_LENGTH_SQL = f"""
WITH {sql.HOLDOUT},
histories AS (
    SELECT zone, day_of_week, hour, list(load_mw ORDER BY timestamp DESC) AS loads
    FROM training GROUP BY ALL),
errors AS (
    SELECT zone, count(*) AS n_readings, avg(abs(list_avg(loads) - load_mw)) AS mae_all,
        avg(abs(list_avg(loads[1:4]) - load_mw)) AS mae_last4,
        avg(abs(loads[1] - load_mw)) AS mae_last1
    FROM held_out JOIN histories USING (zone, day_of_week, hour) GROUP BY ALL)
SELECT *, CASE WHEN mae_all <= least(mae_last4, mae_last1) + 1e-6 THEN 'all'
    WHEN mae_last4 <= mae_last1 + 1e-6 THEN 'last4' ELSE 'last1' END AS best
FROM errors
"""


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of relative forecast error per hour of the day."""
    model, holdout = backtests.train_with_holdout(
        Tables(spark, data_dir).clean_load(), CUTOFF
    )
    return estimate_error_quantiles(backtests.score(model, holdout))

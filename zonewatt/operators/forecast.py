"""Hourly forecasts, daily peaks and prediction intervals from the baseline model."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    collect_list,
    count,
    count_if,
    explode,
    hour,
    struct,
    try_divide,
)

from zonewatt.functions.numbers import MW_TOLERANCE, round_half_even
from zonewatt.functions.times import date_literal, hours_of_day, week_slot
from zonewatt.operators.baseline import Baseline
from zonewatt.operators.ranking import Quantile, exact_quantiles
from zonewatt.schemas import MODEL_KEY, ZONE_TIME_KEY
from zonewatt.workspace import materialize

FORECAST_COLUMNS = ("date", "zone", "timestamp", "pred_load_mw")
MIN_RESIDUALS = 10


def expand_to_dates(zones: DataFrame, dates: Sequence[dt.date]) -> DataFrame:
    """Explode each row into one row per ``date``."""
    return zones.withColumn("date", explode(array(*map(date_literal, dates))))


def expand_to_hours(zone_days: DataFrame) -> DataFrame:
    """Explode each row into one row per hourly ``timestamp``, 00:00 to 23:00 on its ``date``."""
    return zone_days.withColumn("timestamp", explode(hours_of_day(col("date"))))


def forecast_days(model: Baseline, zone_days: DataFrame) -> DataFrame:
    """Forecast 24 hours for each row's ``zone`` and ``date``.

    Adds ``timestamp``, ``tier``, ``pred_mw`` (unrounded) and ``pred_load_mw`` (in whole MW).
    """
    predictions = model.require_all_hours().predict(expand_to_hours(zone_days))
    return predictions.withColumn("pred_load_mw", round_half_even(col("pred_mw")))


def forecast_all_zones(model: Baseline, dates: Sequence[dt.date]) -> DataFrame:
    """Forecast the given dates for every zone in the model."""
    return forecast_days(model, expand_to_dates(model.zones(), dates))


def peak_hour(mw_col: str, tolerance: float = 0.0) -> Column:
    """Aggregate one day's hourly rows to the earliest hour within ``tolerance`` of the peak."""
    hourly = collect_list(
        struct(hour("timestamp").alias("hour"), col(mw_col).alias("mw"))
    )
    near_peak = F.filter(hourly, lambda entry: entry["mw"] >= F.max(mw_col) - tolerance)
    return array_min(near_peak)["hour"]


def summarize_daily_peaks(forecast: DataFrame) -> DataFrame:
    """Aggregate an hourly forecast into daily energy, peak load and fallback count per zone."""
    return forecast.groupBy("zone", "date").agg(
        F.sum("pred_mw").alias("energy_mwh"),
        F.max("pred_mw").alias("peak_mw"),
        peak_hour("pred_mw", MW_TOLERANCE).alias("peak_hour"),
        count_if(col("tier") > 1).cast("int").alias("n_fallback"),
    )


def with_prediction_intervals(
    forecast: DataFrame, load: DataFrame, tail_pct: int = 10
) -> DataFrame:
    """Add a prediction interval that excludes ``tail_pct`` percent in each tail.

    The bounds are quantiles of each zone's historical leave-one-out residuals. Each reading is
    compared with the mean of the others in its cell, because including it would understate the
    error.
    """
    window = Window.partitionBy(*MODEL_KEY)
    load_mw = col("load_mw")
    loo_mean = try_divide(
        F.sum(load_mw).over(window) - load_mw, count("*").over(window) - 1
    )
    residuals = load.withColumns(week_slot()).select(
        "zone", (load_mw - loo_mean).alias("residual")
    )
    quantiles = {"low": Quantile(tail_pct), "high": Quantile(100 - tail_pct)}
    bounds = exact_quantiles(materialize(residuals), ["zone"], "residual", quantiles)
    return forecast.join(
        bounds.filter(col("n") >= MIN_RESIDUALS), "zone", "left"
    ).select(
        *ZONE_TIME_KEY,
        "pred_mw",
        (col("pred_mw") + col("low")).alias("low_mw"),
        (col("pred_mw") + col("high")).alias("high_mw"),
    )

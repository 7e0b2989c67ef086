"""Backtests that evaluate the baseline model on held-out readings."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_from_unix_date,
    least,
    lit,
    sqrt,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from zonewatt.functions.numbers import MW_TOLERANCE
from zonewatt.functions.times import is_before, week_slot
from zonewatt.operators.baseline import Baseline
from zonewatt.operators.forecast import peak_hour
from zonewatt.operators.load import filter_on_the_hour
from zonewatt.schemas import MODEL_KEY
from zonewatt.workspace import materialize

# Number of latest readings per cell that each method averages, in order of preference.
HISTORY_LENGTHS = {"all": None, "last4": 4, "last1": 1}


def train_with_holdout(load: DataFrame, cutoff: dt.date) -> tuple[Baseline, DataFrame]:
    """Train on the readings before ``cutoff`` and return the model and the holdout set."""
    load = materialize(load)
    return Baseline.fit(load.filter(is_before(cutoff))), load.filter(~is_before(cutoff))


def score(model: Baseline, readings: DataFrame) -> DataFrame:
    """Add ``error`` (forecast minus actual), dropping readings that have no prediction."""
    scored = model.predict(readings).dropna(subset="pred_mw")
    return scored.withColumn("error", col("pred_mw") - col("load_mw"))


def relative_error() -> Column:
    """Return a scored reading's absolute relative error, or null if its load is zero."""
    return F.abs(try_divide("error", "load_mw"))


def _error_metrics() -> list[Column]:
    error = col("error")
    return [avg(F.abs(error)).alias("mae"), sqrt(avg(error * error)).alias("rmse")]


def summarize_errors_by_zone(scored: DataFrame) -> DataFrame:
    """Summarize the errors per zone and fallback tier."""
    return scored.groupBy("zone", "tier").agg(
        count("*").alias("n_readings"),
        avg("error").alias("bias"),
        *_error_metrics(),
        avg(relative_error()).alias("mape"),
    )


def evaluate_peak_hours(model: Baseline, readings: DataFrame) -> DataFrame:
    """Flag each complete zone-day whose forecast peak is within one hour of the actual peak."""
    return (
        model.require_all_hours()
        .predict(filter_on_the_hour(readings))
        .groupBy("zone", col("timestamp").cast("date").alias("date"))
        .agg(
            count("*").alias("n_hours"),
            peak_hour("load_mw").alias("actual_hour"),
            F.max("load_mw").alias("actual_mw"),
            peak_hour("pred_mw", MW_TOLERANCE).alias("pred_hour"),
            F.max("pred_mw").alias("pred_mw"),
        )
        .filter(col("n_hours") == 24)
        .drop("n_hours")
        .withColumn("hit", F.abs(col("pred_hour") - col("actual_hour")) <= 1)
    )


def rolling_origin_errors(load: DataFrame) -> DataFrame:
    """Compute errors per date and tier, as if a model were trained on all earlier dates.

    No model is retrained. Each reading changes the mean of one cell, so each fallback is the
    cumulative sum of those deltas divided by the cumulative cell count.
    """
    deltas = materialize(_compute_cell_mean_deltas(load))
    grid_means = (
        deltas.groupBy("hour", "day")
        .agg(F.sum("move").alias("move"), F.sum("new_cells").alias("new_cells"))
        .select("hour", "day", _prior_mean_of_cells("hour").alias("grid_mean"))
    )
    tier = when(col("cell_mean").isNotNull(), 1).otherwise(2)
    zone_predictions = deltas.dropna(subset="zone_mean").select(
        "day",
        "load_mw",
        coalesce("cell_mean", "zone_mean").alias("pred_mw"),
        tier.alias("tier"),
    )
    grid_predictions = (
        deltas.filter(col("zone_mean").isNull())
        .join(grid_means.dropna(), ["hour", "day"])
        .select(
            "day", "load_mw", col("grid_mean").alias("pred_mw"), lit(3).alias("tier")
        )
    )
    return (
        zone_predictions.unionByName(grid_predictions)
        .withColumn("error", col("pred_mw") - col("load_mw"))
        .groupBy(date_from_unix_date("day").alias("date"), "tier")
        .agg(count("*").alias("n_readings"), *_error_metrics())
    )


def _prior_mean_of_cells(*keys: str) -> Column:
    window = (
        Window.partitionBy(*keys)
        .orderBy("day")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return F.sum("move").over(window) / F.sum("new_cells").over(window)


def _compute_cell_mean_deltas(load: DataFrame) -> DataFrame:
    """Compute each reading's cell mean delta, plus its cell and zone means over prior days."""
    window = Window.partitionBy(*MODEL_KEY).orderBy("day")
    start = Window.unboundedPreceding
    running_means = {
        "cell_mean": avg("load_mw").over(window.rangeBetween(start, -1)),
        "mean_without": avg("load_mw").over(window.rowsBetween(start, -1)),
        "mean_with": avg("load_mw").over(window.rowsBetween(start, 0)),
    }
    return (
        load.withColumns(
            {**week_slot(), "day": unix_date(col("timestamp").cast("date"))}
        )
        .repartition("zone", "hour")
        .withColumns(running_means)
        .withColumn("move", col("mean_with") - zeroifnull("mean_without"))
        .withColumn("new_cells", col("mean_without").isNull().cast("int"))
        .withColumn("zone_mean", _prior_mean_of_cells("zone", "hour"))
        .select("hour", "day", "load_mw", "cell_mean", "zone_mean", "move", "new_cells")
    )


def compare_history_lengths(load: DataFrame, cutoff: dt.date) -> DataFrame:
    """Compare each zone's holdout error for means computed over different history lengths."""
    newest_first = Window.partitionBy(*MODEL_KEY).orderBy(col("timestamp").desc())
    cell_window = newest_first.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    recency_rank = col("age")

    def average_history(length: int | None) -> Column:
        in_lookback = recency_rank.between(1, length) if length else recency_rank >= 1
        return avg(when(in_lookback, col("load_mw"))).over(cell_window)

    forecasts = (
        load.withColumns(week_slot())
        .withColumn("age", count_if(is_before(cutoff)).over(newest_first))
        .withColumns(
            {f"pred_{name}": average_history(n) for name, n in HISTORY_LENGTHS.items()}
        )
        .filter((recency_rank == 0) & col("pred_all").isNotNull())
    )
    return compare_methods(forecasts, list(HISTORY_LENGTHS))


def compare_methods(forecasts: DataFrame, methods: Sequence[str]) -> DataFrame:
    """Compute ``mae_<method>`` per zone from each ``pred_<method>`` and select the ``best``.

    Ties within ``MW_TOLERANCE`` go to the method listed first.
    """
    mae_exprs = {
        method: avg(F.abs(col(f"pred_{method}") - col("load_mw"))) for method in methods
    }
    tie_threshold = least(*mae_exprs.values()) + MW_TOLERANCE
    best = coalesce(
        *(when(mae <= tie_threshold, method) for method, mae in mae_exprs.items())
    )
    return forecasts.groupBy("zone").agg(
        count("*").alias("n_readings"),
        *(mae.alias(f"mae_{method}") for method, mae in mae_exprs.items()),
        best.alias("best"),
    )

"""Data quality checks on cleaned load: gaps, stuck meters, spikes and level shifts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    least,
    lit,
    median,
    min_by,
    sqrt,
    try_divide,
)

from zonewatt.functions.times import hour_number, hours, hourly_sequence, week_slot
from zonewatt.operators.baseline import Baseline
from zonewatt.operators.joins import join_lookup
from zonewatt.operators.load_stats import with_previous_hour_load
from zonewatt.operators.ranking import Quantile, exact_quantiles
from zonewatt.operators.series import merge_spans, find_time_gaps
from zonewatt.schemas import MODEL_KEY, READING_COLUMNS, ZONE_TIME_KEY
from zonewatt.workspace import materialize

FULL_DAY_HOURS = 20
# Change points are tied if their scores differ by less than this fraction of the zone's load level.
_TIE_TOLERANCE = 1e-13


def load_gaps(hourly_df: DataFrame) -> DataFrame:
    """List every run of missing hours between a zone's first and last reading."""
    timestamp = col("timestamp")
    previous_ts = col("previous")
    return find_time_gaps(hourly_df, ["zone"]).select(
        "zone",
        (previous_ts + hours(1)).alias("gap_start"),
        (timestamp - hours(1)).alias("gap_end"),
        (hour_number(timestamp) - hour_number(previous_ts) - 1).alias("n_missing"),
    )


def fill_gaps(
    hourly_df: DataFrame, model: Baseline, max_missing_hours: int = 48
) -> DataFrame:
    """Impute short gaps with model predictions. Metered hours have ``tier`` 0."""
    missing_hours = explode(hourly_sequence(col("gap_start"), col("gap_end")))
    missing_df = (
        load_gaps(hourly_df)
        .filter(col("n_missing") <= max_missing_hours)
        .select("zone", missing_hours.alias("timestamp"))
    )
    imputed_df = (
        model.predict(missing_df)
        .withColumnRenamed("pred_mw", "load_mw")
        .dropna(subset="tier")
    )
    return hourly_df.select(*READING_COLUMNS, lit(0).alias("tier")).unionByName(
        imputed_df
    )


def find_stuck_runs(hourly_df: DataFrame, min_hours: int = 4) -> DataFrame:
    """Find runs of constant load lasting at least ``min_hours`` (2 or more)."""
    unchanged_df = (
        with_previous_hour_load(hourly_df)
        .filter(col("load_mw") == col("previous_mw"))
        .select(
            "zone",
            "load_mw",
            (col("timestamp") - hours(1)).alias("start"),
            col("timestamp").alias("end"),
            lit(1).alias("n"),
        )
    )
    return (
        merge_spans(unchanged_df, ["zone", "load_mw"], max_gap_hours=0)
        .select(
            "zone",
            col("start").alias("run_start"),
            col("end").alias("run_end"),
            (col("n") + 1).alias("n_hours"),
            "load_mw",
        )
        .filter(col("n_hours") >= min_hours)
    )


def detect_anomalies(load_df: DataFrame, threshold: float = 10.0) -> DataFrame:
    """Return readings more than ``threshold`` MADs from the median for their zone and hour of week.

    The MAD is the zone's median absolute residual, which is robust to spikes.
    """
    residual = col("load_mw") - col("typical_mw")
    with_median_df = materialize(
        load_df.withColumns(week_slot())
        .withColumn(
            "typical_mw", median("load_mw").over(Window.partitionBy(*MODEL_KEY))
        )
        .select(*READING_COLUMNS, "typical_mw")
    )
    median_quantiles = {"lower": Quantile(50), "upper": Quantile(50, upper=True)}
    mad_df = exact_quantiles(
        with_median_df.withColumn("deviation", F.abs(residual)),
        ["zone"],
        "deviation",
        median_quantiles,
    )
    score = try_divide(residual, (col("lower") + col("upper")) / 2)
    return (
        join_lookup(with_median_df, materialize(mad_df), ["zone"])
        .select(*ZONE_TIME_KEY, "load_mw", "typical_mw", score.alias("score"))
        .filter(F.abs("score") > threshold)
    )


def detect_level_shifts(hourly_df: DataFrame, min_segment_days: int = 7) -> DataFrame:
    """Find the best single change point in each zone's daily mean load.

    The split that minimizes squared error is the one that maximizes the difference of means,
    weighted by the sizes of both segments. The windows contain one row per day.
    """
    level = col("level")
    date_window = Window.partitionBy("zone").orderBy("date")
    preceding_window = date_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    n_days = col("n_days")
    n_before = col("n_before")
    n_after = n_days - n_before
    mean_before = col("mean_before")
    mean_after = col("mean_after")
    split_score = F.abs(mean_after - mean_before) * sqrt(n_before * n_after) / n_days
    tolerance = _TIE_TOLERANCE * (F.abs(mean_before) + F.abs(mean_after))
    return (
        hourly_df.groupBy("zone", col("timestamp").cast("date").alias("date"))
        .agg(count("*").alias("n_hours"), avg("load_mw").alias("level"))
        .filter(col("n_hours") >= FULL_DAY_HOURS)
        .withColumns(
            {
                "n_days": count("*").over(full_window),
                "n_before": count("*").over(preceding_window),
                "mean_before": avg(level).over(preceding_window),
                "sum_after": F.sum(level).over(full_window)
                - F.sum(level).over(preceding_window),
            }
        )
        .filter(least(n_before, n_after) >= min_segment_days)
        .withColumn("mean_after", col("sum_after") / n_after)
        .withColumn(
            "is_best", split_score >= F.max(split_score).over(full_window) - tolerance
        )
        .filter("is_best")
        .groupBy("zone")
        .agg(
            F.max(n_days).cast("int").alias("n_days"),
            F.min("date").alias("shift_date"),
            min_by(mean_before, "date").alias("mean_before"),
            min_by(mean_after, "date").alias("mean_after"),
        )
    )

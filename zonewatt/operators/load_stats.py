"""Energy and peak reports over hourly load (cleaned readings timestamped exactly on the hour)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    element_at,
    inline,
    lag,
    lit,
    row_number,
    sort_array,
    struct,
    try_divide,
    when,
    year,
)

from zonewatt.functions.times import hour_number, year_month
from zonewatt.operators.ranking import Quantile
from zonewatt.operators.series import with_lookback

# 52 weeks, so that a reading is compared with the same weekday.
YEAR_OVER_YEAR_LAG_HOURS = 364 * 24
DURATION_SHARES = (1, 5, 10, 25, 50, 75, 90, 100)
# Round load sums and differences to the watt so that comparisons ignore floating-point error.
MW_DECIMALS = 6


def daily_load(hourly_df: DataFrame) -> DataFrame:
    """Return energy, min and peak load, earliest peak hour and load factor per zone and date."""
    load = col("load_mw")
    peak_sort_key = struct((-load).alias("rank"), F.hour("timestamp").alias("hour"))
    return hourly_df.groupBy("zone", col("timestamp").cast("date").alias("date")).agg(
        count("*").cast("int").alias("n_hours"),
        F.sum(load).alias("energy_mwh"),
        F.min(load).alias("min_mw"),
        F.max(load).alias("peak_mw"),
        F.min(peak_sort_key)["hour"].alias("peak_hour"),
        when(F.max(load) > 0, avg(load) / F.max(load)).alias("load_factor"),
    )


def energy_year_over_year(hourly_df: DataFrame) -> DataFrame:
    """Return monthly energy and like-for-like growth per zone and for the whole grid (null zone).

    Growth only includes readings with a matching reading 364 days earlier. Matches are found with
    ``lag`` over a window containing one reading per year, which avoids a self-join.
    """
    load = col("load_mw")
    hour = col("hour_number")
    prior_year_load = col("earlier_mw")
    yoy_window = Window.partitionBy("zone", "hour_of_cycle").orderBy(hour)
    is_paired = hour - lag(hour).over(yoy_window) == YEAR_OVER_YEAR_LAG_HOURS
    paired_energy = F.sum(when(prior_year_load.isNotNull(), load))
    return (
        hourly_df.withColumn("hour_number", hour_number(col("timestamp")))
        .withColumn("hour_of_cycle", hour % YEAR_OVER_YEAR_LAG_HOURS)
        .withColumns(
            {"earlier_mw": when(is_paired, lag(load).over(yoy_window)), **year_month()}
        )
        .groupingSets(
            [["zone", "year", "month"], ["year", "month"]], "zone", "year", "month"
        )
        .agg(
            count("*").alias("n_hours"),
            F.sum(load).alias("energy_mwh"),
            count(prior_year_load).alias("n_paired"),
            try_divide(paired_energy, F.sum(prior_year_load)).alias("growth_ratio"),
        )
    )


def coincident_peaks(hourly_df: DataFrame, peaks_per_year: int = 5) -> DataFrame:
    """Find each year's highest grid peaks, at most one per day, and every zone's share of them."""
    timestamp = col("timestamp")
    peak_order = (F.round("system_mw", MW_DECIMALS).desc(), timestamp)
    day_window = Window.partitionBy("year", timestamp.cast("date")).orderBy(*peak_order)
    year_window = Window.partitionBy("year").orderBy(*peak_order)
    peaks_df = (
        hourly_df.groupBy(timestamp)
        .agg(F.sum("load_mw").alias("system_mw"))
        .withColumn("year", year(timestamp))
        .withColumn("hour_rank", row_number().over(day_window))
        .filter(col("hour_rank") == 1)
        .withColumn("peak_rank", row_number().over(year_window))
        .filter(col("peak_rank") <= peaks_per_year)
    )
    # Safe to broadcast: there are only a few peaks per year, regardless of the number of zones.
    return hourly_df.join(broadcast(peaks_df), "timestamp").select(
        "year",
        "peak_rank",
        timestamp,
        "system_mw",
        "zone",
        "load_mw",
        try_divide("load_mw", "system_mw").alias("share"),
    )


def with_previous_hour_load(hourly_df: DataFrame) -> DataFrame:
    """Add ``previous_mw``, the load exactly one hour earlier, and drop readings without one."""
    lagged_df = with_lookback(
        hourly_df,
        ["zone"],
        1,
        lambda window: {
            "previous_mw": F.max("load_mw").over(window.rangeBetween(-1, -1))
        },
    )
    return lagged_df.dropna(subset="previous_mw")


def find_largest_ramps(hourly_df: DataFrame, ramps_per_direction: int = 3) -> DataFrame:
    """Return each zone's largest hour-over-hour load increases and decreases."""
    ramp = col("ramp_mw")
    ramp_window = Window.partitionBy("zone", "direction").orderBy(
        F.abs(ramp).desc(), "timestamp"
    )
    return (
        with_previous_hour_load(hourly_df)
        .withColumn(
            "ramp_mw", F.round(col("load_mw") - col("previous_mw"), MW_DECIMALS)
        )
        .withColumn("direction", when(ramp > 0, "up").otherwise("down"))
        .withColumn("ramp_rank", row_number().over(ramp_window))
        .filter((col("ramp_rank") <= ramps_per_direction) & (ramp != 0))
        .select("zone", "direction", "ramp_rank", "timestamp", ramp)
    )


def duration_curve(
    hourly_df: DataFrame, percentages: Sequence[int] = DURATION_SHARES
) -> DataFrame:
    """Return the load that each zone reaches or exceeds for each percentage of a year's hours.

    A zone-year has at most 8,784 hours, so its loads are sorted as a single array.
    """
    n_hours = col("n_hours")
    curve_points = (
        struct(
            lit(pct).alias("pct"),
            element_at("loads", Quantile(pct).position(n_hours).cast("int")).alias(
                "load_mw"
            ),
        )
        for pct in percentages
    )
    return (
        hourly_df.groupBy("zone", year("timestamp").alias("year"))
        .agg(
            count("*").alias("n_hours"),
            sort_array(collect_list("load_mw"), asc=False).alias("loads"),
        )
        .select("zone", "year", n_hours, inline(array(*curve_points)))
        .select("zone", "year", "pct", n_hours, "load_mw")
    )

"""Data quality checks and summary statistics for the provider's observations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    lag,
    lit,
    max_by,
    min_by,
    sequence,
    sqrt,
    struct,
    when,
)

from zonewatt.functions.measures import (
    cooling_degrees,
    heating_degrees,
    is_plausible,
    null_if_implausible,
)
from zonewatt.functions.numbers import is_finite
from zonewatt.functions.times import (
    floor_to_hour,
    hour_number,
    hours,
    to_wall_clock,
    year_month,
)
from zonewatt.operators.load import filter_on_the_hour
from zonewatt.operators.series import with_lookback
from zonewatt.operators.weather import (
    clean_measures,
    get_latest_observations,
    get_measure_names,
    map_points_to_zones,
)
from zonewatt.schemas import POINT_KEY

WINDOW_HOURS = 24
SLIDE_HOURS = 6


def quality_report(observations: DataFrame) -> DataFrame:
    """Count missing and implausible values per point and measure, ignoring exact duplicates."""
    measure_stats = (
        struct(
            lit(name).alias("measure"),
            count("*").alias("n_rows"),
            (count("*") - count(name)).alias("n_missing"),
            count_if(~is_plausible(name)).alias("n_implausible"),
            F.min(name).alias("min_value"),
            F.max(name).alias("max_value"),
        )
        for name in get_measure_names(observations)
    )
    return (
        observations.select(
            *POINT_KEY, "time", "issued_at", *clean_measures(observations)
        )
        .distinct()
        .groupBy(*POINT_KEY)
        .agg(array(*measure_stats).alias("measures"))
        .select(*POINT_KEY, inline("measures"))
    )


def revision_report(observations: DataFrame) -> DataFrame:
    """Report revised hour counts, mean temperature change and maximum revision delay per month."""
    is_revised = col("last_issued") > col("first_issued")
    delay_hours = (col("last_issued") - col("time")).cast("long") / 3600
    temp = null_if_implausible("temp")
    return (
        observations.groupBy(*POINT_KEY, "time")
        .agg(
            F.min("issued_at").alias("first_issued"),
            F.max("issued_at").alias("last_issued"),
            F.abs(max_by(temp, "issued_at") - min_by(temp, "issued_at")).alias(
                "change"
            ),
        )
        .withColumns(year_month("time"))
        .groupBy("year", "month")
        .agg(
            count("*").alias("n_hours"),
            count_if(is_revised).alias("n_revised"),
            avg(when(is_revised, col("change"))).alias("mean_temp_change"),
            F.max(when(is_revised, delay_hours)).alias("max_delay_hours"),
        )
    )


def _get_valid_temperatures(observations: DataFrame) -> DataFrame:
    latest = get_latest_observations(observations).filter(is_plausible("temp"))
    return latest.select(*POINT_KEY, col("time").alias("timestamp"), "temp")


def fill_temperature_gaps(
    observations: DataFrame, zones: DataFrame, max_missing_hours: int = 6
) -> DataFrame:
    """Linearly interpolate short gaps in hourly zone temperatures, flagging new rows ``filled``."""
    hour = hour_number(col("timestamp"))
    step_hours = col("step")
    hours_back = col("hours_back")
    deltas = with_lookback(
        filter_on_the_hour(_get_valid_temperatures(observations)),
        POINT_KEY,
        max_missing_hours + 1,
        lambda window: {
            "step": hour - lag(hour).over(window),
            "rise": col("temp") - lag("temp").over(window),
        },
    )
    n_filled = when(step_hours <= max_missing_hours + 1, step_hours - 1).otherwise(0)
    interpolated = deltas.withColumn(
        "hours_back", explode(sequence(lit(0), n_filled))
    ).select(
        *POINT_KEY,
        (col("timestamp") - hours(1) * hours_back).alias("timestamp"),
        (
            col("temp")
            - when(hours_back > 0, col("rise") * hours_back / step_hours).otherwise(0)
        ).alias("temp"),
        (hours_back > 0).alias("filled"),
    )
    return map_points_to_zones(interpolated, zones)


def daily_degree_days(observations: DataFrame, zones: DataFrame) -> DataFrame:
    """Average heating and cooling degrees per zone and day, in the load data's local time."""
    temp = col("temp")
    per_point = (
        _get_valid_temperatures(observations)
        .groupBy(*POINT_KEY, to_wall_clock(col("timestamp")).cast("date").alias("date"))
        .agg(
            count("*").cast("int").alias("n_hours"),
            F.min(temp).alias("min_temp"),
            F.max(temp).alias("max_temp"),
            avg(heating_degrees(temp)).alias("heating_degrees"),
            avg(cooling_degrees(temp)).alias("cooling_degrees"),
        )
    )
    return map_points_to_zones(per_point, zones)


def _pane_start(time: Column) -> Column:
    return floor_to_hour(time) - hours(1) * (F.hour(time) % SLIDE_HOURS)


def explode_window_starts(time_col: str = "time") -> Column:
    """Explode each row into the start times of all sliding windows that contain ``time_col``."""
    offsets = range(0, WINDOW_HOURS, SLIDE_HOURS)
    return explode(
        array(*(_pane_start(col(time_col)) - hours(offset) for offset in offsets))
    )


def aggregate_sliding_windows(latest_observations: DataFrame) -> DataFrame:
    """Aggregate the latest observations per point over 24-hour windows that slide by 6 hours.

    Observations are pre-aggregated into 6-hour panes, so only the panes are exploded into windows.
    """
    prcp = null_if_implausible("prcp")
    return (
        latest_observations.groupBy(*POINT_KEY, _pane_start(col("time")).alias("pane"))
        .agg(
            count("*").alias("n_hours"),
            F.min(null_if_implausible("temp")).alias("min_temp"),
            F.max(null_if_implausible("temp")).alias("max_temp"),
            F.sum(when(is_finite(prcp), prcp)).alias("prcp_sum"),
        )
        .withColumn("window_start", explode_window_starts("pane"))
        .groupBy(*POINT_KEY, "window_start")
        .agg(
            F.sum("n_hours").cast("int").alias("n_hours"),
            F.min("min_temp").alias("min_temp"),
            F.max("max_temp").alias("max_temp"),
            F.sum("prcp_sum").alias("prcp_sum"),
        )
    )


def forecast_errors(forecasts: DataFrame, observations: DataFrame) -> DataFrame:
    """Compute forecast errors against the latest observations, per point, measure and lead day.

    Exact duplicates count once. A pair counts only for measures that are plausible on both sides.
    """
    measures = [
        m
        for m in get_measure_names(forecasts)
        if m in observations.columns and m != "coco"
    ]
    values = struct(
        *(when(is_finite(col(m)), null_if_implausible(m)).alias(m) for m in measures)
    )
    lead_time = col("time") - col("issued_at") - expr("interval 1 microsecond")
    lead_day = (lead_time.cast("interval day").cast("int") + 1).alias("lead_day")
    predicted = (
        forecasts.filter(col("issued_at") < col("time"))
        .select(*POINT_KEY, "time", "issued_at", *measures)
        .dropDuplicates([*POINT_KEY, "time", "issued_at"])
        .select(*POINT_KEY, "time", lead_day, values.alias("expected"))
    )
    observed = get_latest_observations(observations).select(
        *POINT_KEY, "time", values.alias("observed")
    )

    def build_error_metrics(measure: str) -> Column:
        error = col("expected")[measure] - col("observed")[measure]
        return struct(
            lit(measure).alias("measure"),
            count(error).alias("n_pairs"),
            avg(error).alias("bias"),
            avg(F.abs(error)).alias("mae"),
            sqrt(avg(error * error)).alias("rmse"),
        )

    return (
        predicted.join(observed, [*POINT_KEY, "time"])
        .groupBy(*POINT_KEY, "lead_day")
        .agg(array(*map(build_error_metrics, measures)).alias("summaries"))
        .select("*", inline("summaries"))
        .filter(col("n_pairs") > 0)
        .select(*POINT_KEY, "measure", "lead_day", "n_pairs", "bias", "mae", "rmse")
    )

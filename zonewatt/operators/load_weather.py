"""Joins between load (local time) and weather (UTC).

Readings are joined to their zone's coordinates and then to weather by point and hour, so weather
is not replicated to zone-hours without load. Weather is only shuffled by zone when the load is
bucketed by zone.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    get,
    greatest,
    hour,
    isnull,
    lit,
    month,
    pmod,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from zonewatt.functions.measures import null_if_implausible
from zonewatt.functions.numbers import nan_to_null
from zonewatt.functions.times import (
    ceil_to_hour,
    day_start,
    hours,
    to_utc_hour,
    week_slot,
)
from zonewatt.operators.columns import with_columns_evaluated_once
from zonewatt.operators.joins import join_lookup
from zonewatt.operators.load import filter_on_the_hour
from zonewatt.operators.series import running_max, with_lookback
from zonewatt.operators.weather import (
    get_latest_observations,
    get_latest_observations_by_day,
    get_measure_names,
    get_zone_points,
)
from zonewatt.schemas import MODEL_KEY, POINT_KEY, READING_COLUMNS, ZONE_TIME_KEY
from zonewatt.workspace import materialize

DAY_AHEAD_HOURS = 24
WEEK_HOURS = 168
ZONES_PER_TIMELINE = 100


def with_weather_join_keys(load_df: DataFrame, zones: DataFrame) -> DataFrame:
    """Add the weather join keys to each reading: ``lat``, ``lon`` and ``hour_utc``."""
    timestamp = col("timestamp")
    load_utc_df = with_columns_evaluated_once(
        load_df, {"hour_utc": to_utc_hour(timestamp)}
    )
    return join_lookup(load_utc_df, get_zone_points(zones), ["zone"], "left")


def _hash_coordinates(df: DataFrame) -> DataFrame:
    """Replace each coordinate with its hash, which is collision-free for a single 64-bit value.

    Spark reshuffles rows for a join on doubles even if they were just grouped by the same keys.
    """
    return df.dropna(subset=POINT_KEY).withColumns(
        {name: xxhash64(name) for name in POINT_KEY}
    )


def with_weather(
    load_df: DataFrame, observations: DataFrame, zones: DataFrame, by_zone: bool = False
) -> DataFrame:
    """Left join the latest weather for each zone and hour, nulling implausible temperatures.

    Set ``by_zone`` when the load is bucketed by zone. It is then scanned twice but not shuffled,
    and weather is joined only for the days on which each zone has readings.
    """
    observations = _hash_coordinates(observations)
    zones = _hash_coordinates(zones)
    if by_zone:
        joined_df = _join_by_zone(load_df, observations, zones)
    else:
        weather_df = get_latest_observations(observations).withColumnRenamed(
            "time", "hour_utc"
        )
        weather_df = weather_df.withColumn("temp", null_if_implausible("temp"))
        joined_df = with_weather_join_keys(load_df, zones).join(
            weather_df, [*POINT_KEY, "hour_utc"], "left"
        )
    return joined_df.select(
        *ZONE_TIME_KEY, "hour_utc", "load_mw", *get_measure_names(observations)
    )


def _join_by_zone(
    load_df: DataFrame, observations: DataFrame, zones: DataFrame
) -> DataFrame:
    """Join distinct zone-days to their 24-hour weather arrays, then join those back to the load.

    The day in the join key spreads a point shared by many zones across partitions without salting.
    """
    hour_utc = col("hour_utc")
    load_utc_df = with_columns_evaluated_once(
        load_df, {"hour_utc": to_utc_hour(col("timestamp"))}
    )
    load_utc_df = load_utc_df.withColumn("day_start", day_start(hour_utc))
    zone_days_df = join_lookup(
        load_utc_df.select("zone", "day_start").distinct(),
        get_zone_points(zones),
        ["zone"],
    )
    weather_df = zone_days_df.join(
        get_latest_observations_by_day(observations), [*POINT_KEY, "day_start"], "left"
    )
    return (
        load_utc_df.join(weather_df, ["zone", "day_start"], "left")
        .withColumns(
            {
                name: get(name, hour(hour_utc))
                for name in get_measure_names(observations)
            }
        )
        .withColumn("temp", null_if_implausible("temp"))
    )


def with_weather_as_of(
    load_df: DataFrame,
    observations: DataFrame,
    zones: DataFrame,
    lead_hours: int = DAY_AHEAD_HOURS,
) -> DataFrame:
    """As-of join the latest observation available ``lead_hours`` before each reading's hour.

    An observation is available once it is both observed and issued. Observations and readings are
    unioned into one timeline per point, and the latest observation is forward-filled. Points shared
    by many zones are salted: each timeline gets all the observations and a subset of the zones.
    """
    observations = _hash_coordinates(observations)
    zones = _hash_coordinates(zones)
    required_timelines = ceil(count("*") / ZONES_PER_TIMELINE).alias("n_timelines")
    skewed_points_df = materialize(
        zones.groupBy(*POINT_KEY).agg(required_timelines).filter(col("n_timelines") > 1)
    )
    n_timelines = coalesce("n_timelines", lit(1))

    cutoff = (col("hour_utc") - hours(lead_hours)).alias("cutoff")
    readings_df = materialize(
        join_lookup(
            with_weather_join_keys(load_df, zones), skewed_points_df, POINT_KEY, "left"
        ).select(
            *READING_COLUMNS,
            *POINT_KEY,
            cutoff,
            pmod(xxhash64("zone"), n_timelines).alias("timeline")
        )
    )
    available_df = with_columns_evaluated_once(
        observations, {"cutoff": ceil_to_hour(greatest("time", "issued_at"))}
    )
    version = struct(
        col("time").alias("obs_time"),
        "issued_at",
        nan_to_null(col("temp")).alias("temp"),
    )
    salts = explode(sequence(lit(0), n_timelines - 1)).alias("timeline")
    salted_weather_df = join_lookup(
        available_df, skewed_points_df, POINT_KEY, "left"
    ).select(*POINT_KEY, "cutoff", salts, version.alias("newest"))
    has_point = col("lat").isNotNull()
    combined_df = readings_df.filter(has_point).unionByName(
        salted_weather_df, allowMissingColumns=True
    )
    return (
        running_max(combined_df, [*POINT_KEY, "timeline"], "cutoff", "newest")
        .dropna(how="all", subset=READING_COLUMNS)
        .unionByName(
            readings_df.filter(~has_point | isnull("cutoff")), allowMissingColumns=True
        )
        .select(*READING_COLUMNS, "newest.*")
    )


def temperature_response(load_weather_df: DataFrame, bin_degrees: int = 2) -> DataFrame:
    """Compare each zone's mean load with the weather-independent baseline, per temperature bin."""
    temp_bin = (floor(col("temp") / bin_degrees) * bin_degrees).cast("int")
    return (
        load_weather_df.withColumns(week_slot())
        .withColumn("load_mean", avg("load_mw").over(Window.partitionBy(*MODEL_KEY)))
        .dropna(subset="temp")
        .groupBy("zone", temp_bin.alias("temp_bin"))
        .agg(
            count("*").alias("n_readings"),
            avg("load_mw").alias("mean_mw"),
            avg("load_mean").alias("baseline_mw"),
        )
    )


def grid_load_and_temperature(load_weather_df: DataFrame) -> DataFrame:
    """Return hourly total load and mean temperature, weighted by each zone's mean absolute load."""
    hourly_df = materialize(
        filter_on_the_hour(load_weather_df).select(*READING_COLUMNS, "temp")
    )
    weights_df = hourly_df.groupBy("zone").agg(avg(F.abs("load_mw")).alias("weight"))
    temp, weight = col("temp"), col("weight")
    total_weight = F.sum(when(temp.isNotNull(), weight))
    return (
        join_lookup(hourly_df, materialize(weights_df), ["zone"])
        .groupBy("timestamp")
        .agg(
            count("*").alias("n_zones"),
            F.sum("load_mw").alias("system_mw"),
            count(temp).alias("n_with_temp"),
            try_divide(F.sum(temp * weight), total_weight).alias("weighted_temp"),
        )
    )


def build_forecast_features(load_weather_df: DataFrame) -> DataFrame:
    """Build calendar, temperature and lagged load (24 hours or more) features per hourly reading."""
    max_lookback_hours = DAY_AHEAD_HOURS + WEEK_HOURS - 1

    def build_lag_features(window: WindowSpec) -> dict[str, Column]:
        def mean_between(max_lag: int, min_lag: int) -> Column:
            return avg("load_mw").over(window.rangeBetween(-max_lag, -min_lag))

        return {
            "lag_24h": mean_between(DAY_AHEAD_HOURS, DAY_AHEAD_HOURS),
            "lag_168h": mean_between(WEEK_HOURS, WEEK_HOURS),
            "mean_prior_week": mean_between(max_lookback_hours, DAY_AHEAD_HOURS),
        }

    calendar_features = {**week_slot(), "month": month("timestamp")}
    hourly_df = filter_on_the_hour(load_weather_df).select(*READING_COLUMNS, "temp")
    return (
        with_lookback(hourly_df, ["zone"], max_lookback_hours, build_lag_features)
        .withColumns(calendar_features)
        .select(
            *READING_COLUMNS,
            *calendar_features,
            "lag_24h",
            "lag_168h",
            "mean_prior_week",
            "temp"
        )
    )

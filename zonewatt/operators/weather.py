"""Transform the provider's point-level observations into zone-level weather.

``observations`` has ``lat``, ``lon``, ``time`` in UTC, any subset of the measures and, for data
with revisions, ``issued_at``. ``zones`` is a validated zone map. Rows are processed per point
before being joined to the zones that share that point.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    max_by,
    row_number,
    struct,
    when,
    zeroifnull,
)

from zonewatt.functions.numbers import nan_to_null, parse_decimal
from zonewatt.functions.text import strip
from zonewatt.functions.times import DateRange, day_start
from zonewatt.operators.columns import parse_time_column
from zonewatt.operators.joins import join_lookup
from zonewatt.schemas import MEASURES, POINT_KEY, ZONE_TIME_KEY


def get_measure_names(df: DataFrame) -> list[str]:
    """Return the names of the measure columns in ``df``, in ``MEASURES`` order."""
    return [measure for measure in MEASURES if measure in df.columns]


def clean_measures(df: DataFrame) -> list[Column]:
    """Return the measure columns cast to double, with NaN replaced by null."""
    return [
        nan_to_null(col(name).cast("double")).alias(name)
        for name in get_measure_names(df)
    ]


def get_zone_points(zones: DataFrame) -> DataFrame:
    """Return ``zone``, ``lat`` and ``lon`` for the zones that have coordinates."""
    return zones.select("zone", *POINT_KEY).dropna(subset=POINT_KEY)


def filter_by_date_range(observations: DataFrame, date_range: DateRange) -> DataFrame:
    """Return the observations within ``date_range``."""
    return observations.filter(date_range.contains(col("time")))


def map_points_to_zones(per_point: DataFrame, zones: DataFrame) -> DataFrame:
    """Replace each row's coordinates with ``zone``, producing one row per zone at that point."""
    non_key_columns = [name for name in per_point.columns if name not in POINT_KEY]
    return join_lookup(per_point, get_zone_points(zones), POINT_KEY).select(
        "zone", *non_key_columns
    )


def join_weather_to_zones(observations: DataFrame, zones: DataFrame) -> DataFrame:
    """Join observations to zones on their coordinates, keeping duplicates and revisions."""
    time = col("time").alias("timestamp")
    per_point = observations.select(*POINT_KEY, time, *clean_measures(observations))
    return map_points_to_zones(per_point, zones).select(
        "timestamp", "zone", *get_measure_names(observations)
    )


def get_latest_observations(observations: DataFrame) -> DataFrame:
    """Return the latest version per point and time. Nulls are not filled from earlier versions."""
    issued_at = col("issued_at")
    latest_first_window = Window.partitionBy(*POINT_KEY, "time").orderBy(
        issued_at.desc()
    )
    measures = (
        when(issued_at.isNotNull(), col(m)).alias(m)
        for m in get_measure_names(observations)
    )
    return (
        observations.select(
            *POINT_KEY, "time", issued_at, *clean_measures(observations)
        )
        .withColumn("turn", row_number().over(latest_first_window))
        .filter(col("turn") == 1)
        .select(*POINT_KEY, "time", issued_at, *measures)
    )


def get_latest_observations_by_day(observations: DataFrame) -> DataFrame:
    """Return the result of :func:`get_latest_observations` as one row per point and ``day_start``.

    ``issued_at`` and the measures are 24-element arrays indexed by hour, null where nothing was
    issued. Duplicates and revisions are reduced by partial aggregation before the shuffle.
    """
    time = col("time")
    day = day_start(time).alias("day_start")
    hour = F.hour(time).alias("hour")
    issued_at_by_hour = [when(col("hour") == n, col("issued_at")) for n in range(24)]

    def collect_latest_by_hour(name: str) -> Column:
        return array(
            *(max_by(name, issued_at) for issued_at in issued_at_by_hour)
        ).alias(name)

    return (
        observations.select(
            *POINT_KEY, day, hour, "issued_at", *clean_measures(observations)
        )
        .groupBy(*POINT_KEY, "day_start")
        .agg(
            *map(
                collect_latest_by_hour, ["issued_at", *get_measure_names(observations)]
            )
        )
    )


def get_latest_zone_weather(observations: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the latest observation for each zone and timestamp."""
    latest = get_latest_observations(observations).withColumnRenamed(
        "time", "timestamp"
    )
    return map_points_to_zones(latest, zones)


def summarize_fetch_coverage(observations: DataFrame, zones: DataFrame) -> DataFrame:
    """Return each zone's weather row count, ``n_rows``, with a ``reason`` if it is zero."""
    counts = observations.groupBy(*POINT_KEY).count()
    reason = when(col("lat").isNull(), "bad_coords").when(
        col("count").isNull(), "no_data"
    )
    return zones.join(counts, list(POINT_KEY), "left").select(
        "zone", coalesce("count", lit(0)).alias("n_rows"), reason.alias("reason")
    )


def count_rows_by_zone(observations: DataFrame, zones: DataFrame) -> DataFrame:
    """Count weather rows and distinct hours per zone, and add a total row with a null zone."""
    per_point = observations.groupBy(*POINT_KEY).agg(
        count("*").alias("n_rows"), count_distinct("time").alias("n_hours")
    )
    per_zone = get_zone_points(zones).join(per_point, list(POINT_KEY)).drop(*POINT_KEY)
    total = per_zone.agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in ("n_rows", "n_hours"))
    )
    return per_zone.unionByName(total, allowMissingColumns=True)


def archived_weather(archive: DataFrame) -> DataFrame:
    """Parse the timestamp strings of an archived download, dropping rows that fail to parse."""
    parsed = parse_time_column(archive).dropna(subset="timestamp")
    return parsed.select("timestamp", "zone", *clean_measures(archive))


def parse_weather_fields(raw_weather: DataFrame) -> DataFrame:
    """Parse weather strings, nulling invalid measures and dropping rows with invalid timestamps."""
    measures = get_measure_names(raw_weather)
    return (
        parse_time_column(raw_weather)
        .dropna(subset="timestamp")
        .withColumns({name: strip(col(name)) for name in measures})
        .withColumns({name: parse_decimal(col(name)) for name in measures})
    )


def upsert_weather(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert by zone and timestamp, replacing all matching rows, and tag each row's ``action``."""
    join_keys = list(ZONE_TIME_KEY)
    unchanged = existing.join(incoming, join_keys, "anti").withColumn(
        "action", lit("kept")
    )
    existing_keys = (
        existing.select(*join_keys).distinct().withColumn("action", lit("updated"))
    )
    upserted = incoming.join(existing_keys, join_keys, "left").fillna(
        {"action": "inserted"}
    )
    return unchanged.unionByName(upserted, allowMissingColumns=True)


def diff_weather(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Count added, removed, changed and unchanged hours per zone from ``existing`` to ``incoming``.

    A duplicated hour is unchanged only if its min and max versions both equal the incoming one.
    """
    values = struct(*MEASURES)
    old_min = col("low")
    old_max = col("high")
    new = col("new")
    is_unchanged = (old_min == new) & (old_max == new)
    return (
        existing.dropna(subset="zone")
        .select(*ZONE_TIME_KEY, values.alias("old"))
        .unionByName(
            incoming.select(*ZONE_TIME_KEY, values.alias("new")),
            allowMissingColumns=True,
        )
        .groupBy(*ZONE_TIME_KEY)
        .agg(
            F.min("old").alias("low"),
            F.max("old").alias("high"),
            F.max(new).alias("new"),
        )
        .groupBy("zone")
        .agg(
            count_if(old_min.isNull()).alias("n_added"),
            count_if(new.isNull()).alias("n_removed"),
            count_if(~is_unchanged).alias("n_changed"),
            count_if(is_unchanged).alias("n_unchanged"),
        )
    )

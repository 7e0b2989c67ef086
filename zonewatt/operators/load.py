"""Parse and deduplicate raw metered load lines into one reading per zone and timestamp.

Raw lines have the three export columns as strings, plus ``file_path`` and ``line_no`` for ordering.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    count,
    date_add,
    expr,
    first,
    get,
    lit,
    posexplode,
    row_number,
    struct,
    when,
)

from zonewatt.errors import NoDataError
from zonewatt.functions.numbers import parse_decimal
from zonewatt.functions.text import normalize_zone, null_if_missing, strip
from zonewatt.functions.times import (
    DateRange,
    day_start,
    hours,
    is_on_the_hour,
    parse_timestamp,
    to_utc,
    to_wall_clock,
)
from zonewatt.operators.columns import (
    with_columns_evaluated_once,
    lowercase_headers,
    parse_time_column,
    require_columns,
)
from zonewatt.operators.ranking import first_per_key
from zonewatt.schemas import (
    LINE_ORDER_COLUMNS,
    RAW_MW_COLUMN,
    RAW_LOAD_COLUMNS,
    RAW_TIME_COLUMN,
    RAW_ZONE_COLUMN,
    READING_COLUMNS,
    ZONE_TIME_KEY,
)
from zonewatt.sources.zone_buckets import repartition_by_zone

# Rejection reasons in the order they are checked, each mapped to the parsed column that is null.
DEFECTS = {"bad_timestamp": "timestamp", "missing_zone": "zone", "bad_load": "load_mw"}


def parse_load_lines(raw: DataFrame, time_formats: Sequence[str] = ()) -> DataFrame:
    """Parse ``timestamp``, ``zone`` and ``load_mw`` from raw lines; invalid values become null.

    Zero and negative loads are valid readings. A whitespace-only zone becomes an empty string.
    """
    raw = lowercase_headers(raw)
    require_columns(raw, RAW_LOAD_COLUMNS)
    stripped = raw.withColumns(
        {
            "timestamp": strip(col(RAW_TIME_COLUMN).cast("string")),
            "zone": null_if_missing(col(RAW_ZONE_COLUMN).cast("string")),
            "load_mw": strip(col(RAW_MW_COLUMN).cast("string")),
        }
    )
    return with_columns_evaluated_once(
        stripped,
        {
            "timestamp": parse_timestamp(col("timestamp"), time_formats),
            "zone": normalize_zone(col("zone")),
            "load_mw": parse_decimal(col("load_mw")),
        },
    )


def rejection_reason() -> Column:
    """Return the first rejection reason for a parsed line, or null if it is valid."""
    return coalesce(
        *(when(col(name).isNull(), reason) for reason, name in DEFECTS.items())
    )


def valid_lines(raw: DataFrame, time_formats: Sequence[str] = ()) -> DataFrame:
    """Parse raw lines and keep the valid ones, including duplicates."""
    return (
        parse_load_lines(raw, time_formats)
        .dropna(subset=READING_COLUMNS)
        .drop(*RAW_LOAD_COLUMNS)
    )


def deduplicate_keep_first(lines: DataFrame, by_zone: bool = False) -> DataFrame:
    """Keep the first valid line per zone and timestamp, ordered by file path and line number.

    A later file therefore never corrects an earlier one, and the second 01:00 of the autumn DST
    transition is dropped; :func:`to_utc_series` preserves it. With ``by_zone``, the same lines are
    returned partitioned by zone, ready for a bucketed write.
    """
    require_columns(lines, LINE_ORDER_COLUMNS)
    lines = lines.select(*READING_COLUMNS, *LINE_ORDER_COLUMNS)
    return (
        _deduplicate_keep_first_by_zone(lines)
        if by_zone
        else first_per_key(lines, ZONE_TIME_KEY, LINE_ORDER_COLUMNS)
    )


def _deduplicate_keep_first_by_zone(lines: DataFrame) -> DataFrame:
    """Deduplicate and repartition by zone, packing each zone-day into one row for both shuffles.

    Map-side aggregation removes duplicates before the first shuffle. Hourly rows would be spread
    across partitions and compress worse as the partition count grows.
    """
    fields = [*LINE_ORDER_COLUMNS, "load_mw"]
    hour = col("hour")
    first_per_hour = [F.min(when(hour == n, col("line"))) for n in range(24)]
    zone_days = (
        _with_day_start(lines)
        .withColumns({"hour": F.hour("timestamp"), "line": struct(*fields)})
        .groupBy("zone", "day_start")
        .agg(
            *(
                array(*(line[name] for line in first_per_hour)).alias(name)
                for name in fields
            )
        )
    )
    return (
        repartition_by_zone(zone_days)
        .select(
            "zone",
            "day_start",
            *LINE_ORDER_COLUMNS,
            posexplode("load_mw").alias("hour", "load_mw"),
        )
        .filter(col("load_mw").isNotNull())
        .withColumn("timestamp", col("day_start") + hours(1) * hour)
        .select(
            *READING_COLUMNS,
            *(get(name, hour).alias(name) for name in LINE_ORDER_COLUMNS),
        )
    )


def clean_load(raw: DataFrame, by_zone: bool = False) -> DataFrame:
    """Parse raw lines into ``zone``, ``timestamp`` and ``load_mw``, unique by zone and time."""
    return deduplicate_keep_first(valid_lines(raw), by_zone).select(*READING_COLUMNS)


def filter_on_the_hour(df: DataFrame) -> DataFrame:
    """Keep the rows whose timestamp is exactly on the hour."""
    return df.filter(is_on_the_hour(col("timestamp")))


def find_lines_to_upsert(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the valid incoming lines that sort first for their key, ahead of any stored lines.

    ``displaced_mw`` is the load of the first stored line, or null if there is none. Ties go to the
    stored line, so replaying an already stored line returns nothing.
    """
    line = struct(*LINE_ORDER_COLUMNS, "is_new", "load_mw")
    is_new = col("is_new")
    tagged_stored, tagged_incoming = (
        df.select(*READING_COLUMNS, *LINE_ORDER_COLUMNS, lit(flag).alias("is_new"))
        for df, flag in ((stored, False), (incoming, True))
    )
    return (
        tagged_stored.unionByName(tagged_incoming)
        .groupBy(*ZONE_TIME_KEY)
        .agg(F.min(line).alias("first"), F.min(when(~is_new, line)).alias("stored"))
        .select(*ZONE_TIME_KEY, "first.*", col("stored.load_mw").alias("displaced_mw"))
        .filter(is_new)
        .drop("is_new")
    )


def _with_day_start(df: DataFrame) -> DataFrame:
    """Add ``day_start``: the timestamp with its hour set to 0, shared by at most 24 timestamps."""
    return df.withColumn("day_start", day_start(col("timestamp")))


def find_matching_stored_lines(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return stored lines that match an incoming zone and timestamp, adding ``day_start``.

    Incoming lines are shuffled as one bitmask of hours per zone-day. Each day's stored lines stay
    in one partition, so they compress well and :func:`deduplicate_keep_latest` avoids a reshuffle.
    """
    join_keys = ["zone", "day_start"]
    hour_bit = expr("shiftleft(1, hour(timestamp))")
    masks = (
        _with_day_start(incoming)
        .groupBy(*join_keys)
        .agg(bit_or(hour_bit).alias("new_hours"))
    )
    is_match = col("new_hours").bitwiseAND(hour_bit) != 0
    joined = _with_day_start(stored).join(masks.hint("shuffle_hash"), join_keys)
    return joined.filter(is_match).drop("new_hours")


def deduplicate_keep_latest(lines: DataFrame) -> DataFrame:
    """Keep the latest received load per key.

    ``corrected`` is true if it differs from the load that keep-first deduplication would select.
    """
    return (
        lines.groupBy(*ZONE_TIME_KEY, *({"day_start"} & set(lines.columns)))
        .agg(
            F.max(struct("received_at", *LINE_ORDER_COLUMNS, "load_mw")).alias(
                "latest"
            ),
            F.min(struct(*LINE_ORDER_COLUMNS, "load_mw")).alias("first"),
            count("*").alias("n_lines"),
        )
        .select(
            *ZONE_TIME_KEY,
            "latest.load_mw",
            "latest.received_at",
            "n_lines",
            (col("latest.load_mw") != col("first.load_mw")).alias("corrected"),
        )
    )


def to_utc_series(lines: DataFrame) -> DataFrame:
    """Convert valid lines to UTC, keeping one reading per zone and UTC timestamp.

    In the ambiguous autumn DST hour, a second line from the same file as the first is treated as
    the standard-time occurrence. Nonexistent local times in the spring DST gap are dropped.
    """
    local_ts = col("timestamp")
    utc_ts = col("timestamp_utc")
    window = Window.partitionBy(*ZONE_TIME_KEY).orderBy(*LINE_ORDER_COLUMNS)
    first_two = (
        lines.select(*READING_COLUMNS, *LINE_ORDER_COLUMNS)
        .withColumn("turn", row_number().over(window))
        .filter(col("turn") <= 2)
        .withColumn("first_file", first("file_path").over(window))
        .filter(col("file_path") == col("first_file"))
    )
    return (
        with_columns_evaluated_once(
            first_two,
            {"timestamp_utc": to_utc(local_ts) + hours(1) * (col("turn") - 1)},
        )
        .filter(to_wall_clock(utc_ts) == local_ts)
        .select("zone", utc_ts, local_ts, "load_mw")
    )


def parse_line_timestamps(
    raw: DataFrame, *columns: str, time_formats: Sequence[str] = ()
) -> DataFrame:
    """Return every valid ``timestamp`` in the raw lines, regardless of zone or load validity."""
    raw = lowercase_headers(raw)
    require_columns(raw, [RAW_TIME_COLUMN])
    raw_timestamps = raw.select(*columns, col(RAW_TIME_COLUMN).alias("timestamp"))
    return parse_time_column(raw_timestamps, time_formats).dropna(subset="timestamp")


def compute_date_span(raw: DataFrame, time_formats: Sequence[str] = ()) -> DataFrame:
    """Return a single row with ``start_date``, ``end_date`` and ``end_excl``.

    All three are null if no line has a valid timestamp.
    """
    return (
        parse_line_timestamps(raw, time_formats=time_formats)
        .agg(
            F.min("timestamp").cast("date").alias("start_date"),
            F.max("timestamp").cast("date").alias("end_date"),
        )
        .withColumn("end_excl", date_add("end_date", 1))
    )


def collect_date_range(span: DataFrame) -> DateRange:
    """Collect a :func:`compute_date_span` result for use as literals in later filters.

    Raises ``NoDataError`` if the span is empty.
    """
    start_date, end_date, _ = span.first()
    if start_date is None:
        raise NoDataError("No load line has a valid timestamp")
    return DateRange(start_date, end_date)

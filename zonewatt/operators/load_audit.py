"""Load feed audits: rejected lines, conflicting duplicates, late data and unmatched join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    inline,
    lit,
    min_by,
    sort_array,
    struct,
    when,
)

from zonewatt.functions.text import normalize_zone
from zonewatt.functions.times import hour_number, hours, year_month
from zonewatt.operators.load import (
    rejection_reason,
    parse_line_timestamps,
    parse_load_lines,
)
from zonewatt.schemas import (
    LINE_ORDER_COLUMNS,
    RAW_LOAD_COLUMNS,
    READING_COLUMNS,
    ZONE_TIME_KEY,
)
from zonewatt.workspace import materialize

# Zone-days with more lines than this are too skewed for a single task. Their keys are broadcast.
MAX_DAY_LINES = 10_000

_REJECTED_LINE_COLUMNS = (*LINE_ORDER_COLUMNS, "reason", *RAW_LOAD_COLUMNS)


def find_invalid_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the lines that fail validation, with their raw values and rejection ``reason``."""
    return (
        parsed_df.withColumn("reason", rejection_reason())
        .dropna(subset="reason")
        .select(*_REJECTED_LINE_COLUMNS)
    )


def dropped_lines(raw: DataFrame) -> DataFrame:
    """Return every line that ingestion drops as invalid or duplicate.

    Lines are shuffled once, partitioned by zone and date, because adjacent lines compress well.
    Skewed zone-days are handled separately so that the work can be split across tasks.
    """
    parsed_df = materialize(
        parse_load_lines(raw).select(
            *LINE_ORDER_COLUMNS, *RAW_LOAD_COLUMNS, *READING_COLUMNS
        )
    )
    day_key = ["zone", "date"]
    valid_df = parsed_df.dropna(subset=READING_COLUMNS).withColumn(
        "date", col("timestamp").cast("date")
    )
    skewed_counts_df = materialize(
        valid_df.groupBy(*day_key).count().filter(col("count") > MAX_DAY_LINES)
    )
    skewed_keys_df = broadcast(skewed_counts_df.select(*day_key))
    regular_df, skewed_df = (
        valid_df.join(skewed_keys_df, day_key, how) for how in ("anti", "semi")
    )
    line_order = struct(*LINE_ORDER_COLUMNS)
    duplicates_df = (
        regular_df.repartition(*day_key)
        .withColumn(
            "winner", F.min(line_order).over(Window.partitionBy(*day_key, "timestamp"))
        )
        .unionByName(_find_duplicate_lines(skewed_df))
        .filter(line_order != col("winner"))
        .withColumn("reason", lit("duplicate"))
    )
    return find_invalid_lines(parsed_df).unionByName(
        duplicates_df.select(*_REJECTED_LINE_COLUMNS)
    )


def _find_duplicate_lines(valid_df: DataFrame) -> DataFrame:
    """Return lines that share a zone and timestamp, with ``winner`` identifying the one to keep.

    The first line per key is aggregated, materialized and joined back, which lets adaptive query
    execution split a skewed key across tasks.
    """
    duplicate_keys_df = materialize(
        valid_df.groupBy(*ZONE_TIME_KEY)
        .agg(
            F.min(struct(*LINE_ORDER_COLUMNS)).alias("winner"),
            count("*").alias("n_lines"),
        )
        .filter(col("n_lines") > 1)
        .drop("n_lines")
    )
    return valid_df.join(duplicate_keys_df, list(ZONE_TIME_KEY))


def find_duplicate_conflicts(lines_df: DataFrame) -> DataFrame:
    """Find zone-timestamp keys with conflicting loads, and the value kept by first-wins dedup."""
    return (
        lines_df.groupBy(*ZONE_TIME_KEY, "file_path")
        .agg(
            count("*").alias("n_lines"),
            min_by("load_mw", "line_no").alias("kept_mw"),
            F.min("load_mw").alias("min_mw"),
            F.max("load_mw").alias("max_mw"),
        )
        .groupBy(*ZONE_TIME_KEY)
        .agg(
            F.sum("n_lines").alias("n_lines"),
            count("*").alias("n_files"),
            min_by("kept_mw", "file_path").alias("kept_mw"),
            F.min("file_path").alias("kept_file"),
            F.min("min_mw").alias("min_mw"),
            F.max("max_mw").alias("max_mw"),
        )
        .filter(col("min_mw") != col("max_mw"))
    )


def file_time_spans(raw: DataFrame) -> DataFrame:
    """Return the minimum, maximum and count of valid timestamps in each export file."""
    return (
        parse_line_timestamps(raw, "file_path")
        .groupBy("file_path")
        .agg(
            F.min("timestamp").alias("min_ts"),
            F.max("timestamp").alias("max_ts"),
            count("*").alias("n_lines"),
        )
    )


def summarize_arrival_delays(
    lines_df: DataFrame, thresholds: Sequence[int] = (24, 48, 168, 720)
) -> DataFrame:
    """Return the share of each month's valid lines that arrived within each threshold, in hours."""
    delay = col("received_at") - col("timestamp")
    threshold_stats = (
        struct(
            lit(threshold).alias("within_hours"),
            count("*").alias("n_lines"),
            count_if(delay <= hours(threshold)).alias("n_arrived"),
        )
        for threshold in thresholds
    )
    return (
        lines_df.withColumns(year_month())
        .groupBy("year", "month")
        .agg(array(*threshold_stats).alias("limits"))
        .select("year", "month", inline("limits"))
        .withColumn("share", col("n_arrived") / col("n_lines"))
    )


def find_stale_zones(lines_df: DataFrame, max_staleness_hours: int = 48) -> DataFrame:
    """Find zones whose latest valid line lags the whole feed's by over ``max_staleness_hours``."""
    last_hour = hour_number(col("last_ts"))
    latest_by_zone_df = materialize(
        lines_df.groupBy("zone").agg(F.max("timestamp").alias("last_ts"))
    )
    latest_feed_hour = latest_by_zone_df.agg(F.max(last_hour)).first()[0]
    staleness_df = latest_by_zone_df.withColumn(
        "hours_silent", lit(latest_feed_hour) - last_hour
    )
    return staleness_df.filter(col("hours_silent") > max_staleness_hours)


def reconcile_zone_codes(load_df: DataFrame, zone_map_df: DataFrame) -> DataFrame:
    """Compare load zone codes with zone map keys, which must match exactly to join."""
    code, map_keys = col("code"), col("map_keys")
    load_codes_df = load_df.groupBy(col("zone").alias("code")).agg(
        count("*").alias("n_readings")
    )
    map_codes_df = zone_map_df.groupBy(normalize_zone(col("zone")).alias("code")).agg(
        sort_array(collect_list("zone")).alias("map_keys")
    )
    status = (
        when(map_keys.isNull(), "load_only")
        .when(col("n_readings").isNull(), "map_only")
        .when(array_contains(map_keys, code), "matched")
        .otherwise("respelled")
    )
    return load_codes_df.join(map_codes_df, "code", "full").select(
        code,
        status.alias("status"),
        coalesce("n_readings", lit(0)).alias("n_readings"),
        coalesce(map_keys, array().cast("array<string>")).alias("map_keys"),
    )

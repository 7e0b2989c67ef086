"""Individual load ingestion steps, for inspecting how each one transforms the data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, posexplode

from zonewatt.functions import text, times
from zonewatt.operators.columns import parse_time_column, union_by_name
from zonewatt.operators.load import deduplicate_keep_first, parse_load_lines
from zonewatt.operators.ranking import with_global_row_number
from zonewatt.plans import shared_sql as sql
from zonewatt.plans.files import DELIVERED_LINES_CTES, read_delivered_lines
from zonewatt.plans.tables import Tables
from zonewatt.schemas import (
    LINE_ORDER_COLUMNS,
    RAW_LOAD_COLUMNS,
    RAW_TIME_COLUMN,
    RAW_ZONE_COLUMN,
    READING_COLUMNS,
    ZONE_TIME_KEY,
)
from zonewatt.sources.csv_tables import read_csv
from zonewatt.sources.deliveries import audit_load_headers


def scan_load_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read one load CSV using its header and select the three load columns as strings."""
    path, multiline = Tables(spark, data_dir).as_csv("load_readings")
    return read_csv(spark, path, multiline=multiline).select(*RAW_LOAD_COLUMNS)


SCAN_LOAD_CSV_SQL = """
SELECT nullif(datetime_beginning_ept, '') AS datetime_beginning_ept,
    nullif(load_area, '') AS load_area, nullif(mw, '') AS mw
FROM load_readings
"""


def scan_load_glob(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the lines of all matching files in first-wins deduplication order."""
    numbered = with_global_row_number(
        read_delivered_lines(Tables(spark, data_dir)), LINE_ORDER_COLUMNS
    )
    return numbered.select("position", "file_name", *RAW_LOAD_COLUMNS)


SCAN_LOAD_GLOB_SQL = f"""
WITH {DELIVERED_LINES_CTES}
SELECT row_number() OVER (ORDER BY file_path, line_no) AS position, file_path AS file_name,
    datetime_beginning_ept, load_area, mw
FROM delivered
"""


def lowercase_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each delivered file's column names as ingested: lowercased but not trimmed."""
    audit = audit_load_headers(Tables(spark, data_dir).read("load_files"))
    return audit.select("file_name", posexplode("header").alias("column_index", "name"))


LOWERCASE_HEADERS_SQL = f"""
WITH {DELIVERED_LINES_CTES}
SELECT file_name, generate_subscripts(header, 1)::INT - 1 AS column_index, unnest(header) AS name
FROM headers
"""


def union_load_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the lines from the feed and the delivered files, keeping duplicates."""
    tables = Tables(spark, data_dir)
    return union_by_name([tables.raw_load(), read_delivered_lines(tables)]).select(
        *RAW_LOAD_COLUMNS
    )


UNION_LOAD_BATCHES_SQL = f"""
WITH {DELIVERED_LINES_CTES}
SELECT datetime_beginning_ept, load_area, mw
FROM (FROM load_readings UNION ALL BY NAME FROM delivered)
"""


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's raw timestamp and its parsed value, which is null if invalid."""
    raw = Tables(spark, data_dir).raw_load()
    return parse_time_column(
        raw.select(
            *LINE_ORDER_COLUMNS,
            RAW_TIME_COLUMN,
            col(RAW_TIME_COLUMN).alias("timestamp"),
        )
    )


PARSE_TIMESTAMPS_SQL = f"""
WITH {sql.LOAD} SELECT file_path, line_no, datetime_beginning_ept, timestamp FROM parsed
"""


def normalize_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each distinct raw zone code with its line count and normalized value."""
    by_raw_zone = Tables(spark, data_dir).raw_load().groupBy(RAW_ZONE_COLUMN)
    line_counts = by_raw_zone.agg(count("*").alias("n_lines"))
    return line_counts.withColumn("zone", text.normalize_zone(col(RAW_ZONE_COLUMN)))


NORMALIZE_ZONE_SQL = f"""
SELECT load_area, count(*) AS n_lines, upper({sql.strip_whitespace("load_area")}) AS zone
FROM load_readings GROUP BY load_area
"""


def project_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line into typed zone, timestamp and load columns; invalid values become null."""
    return parse_load_lines(Tables(spark, data_dir).raw_load()).select(
        *LINE_ORDER_COLUMNS, *READING_COLUMNS
    )


PROJECT_LOAD_SQL = f"""
WITH {sql.LOAD} SELECT file_path, line_no, zone, timestamp, load_mw FROM parsed
"""


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines with a null zone, timestamp or load. Zero and negative loads are kept."""
    return (
        Tables(spark, data_dir)
        .valid_lines()
        .select(*LINE_ORDER_COLUMNS, *READING_COLUMNS)
    )


DROP_INCOMPLETE_ROWS_SQL = f"""
WITH {sql.LOAD} SELECT file_path, line_no, zone, timestamp, load_mw FROM lines
"""


def dedup_first_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by zone and timestamp, keeping the first reading and its source file and line."""
    return deduplicate_keep_first(Tables(spark, data_dir).valid_lines())


DEDUP_FIRST_WINS_SQL = f"""
WITH {sql.LOAD} SELECT zone, timestamp, load_mw, file_path, line_no FROM readings
"""


def sort_zone_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the clean load by zone and timestamp and add a global row number."""
    return with_global_row_number(Tables(spark, data_dir).clean_load(), ZONE_TIME_KEY)


SORT_ZONE_TIME_SQL = f"""
WITH {sql.LOAD} SELECT row_number() OVER (ORDER BY zone, timestamp) AS position, * FROM clean
"""


def hour_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the weekday (Monday is 0) and hour that identify each clean reading's model cell."""
    return (
        Tables(spark, data_dir)
        .clean_load()
        .select(*ZONE_TIME_KEY)
        .withColumns(times.week_slot())
    )


HOUR_WEEKDAY_SQL = (
    f"WITH {sql.LOAD} SELECT zone, timestamp, day_of_week, hour FROM readings"
)


def floor_to_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each clean reading's date and its timestamp truncated to midnight."""
    timestamp = col("timestamp")
    day_columns = {
        "date": timestamp.cast("date"),
        "midnight": times.midnight(timestamp),
    }
    return (
        Tables(spark, data_dir)
        .clean_load()
        .select(*ZONE_TIME_KEY)
        .withColumns(day_columns)
    )


FLOOR_TO_DAY_SQL = f"""
WITH {sql.LOAD} SELECT zone, timestamp, date, date::TIMESTAMP AS midnight FROM readings
"""

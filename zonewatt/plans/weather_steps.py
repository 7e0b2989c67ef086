"""Queries for individual weather job steps and for jobs run with non-default options."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from zonewatt.functions import times
from zonewatt.jobs.split import read_periods, split_weather
from zonewatt.jobs.weather import backfill, download, download_month, read_download
from zonewatt.operators.columns import rename_time_column, union_by_name
from zonewatt.operators.periods import Period, summarize_periods, period_label
from zonewatt.operators.weather import (
    clean_measures,
    get_latest_zone_weather,
    join_weather_to_zones,
)
from zonewatt.operators.weather_requests import resolve_request_windows
from zonewatt.plans import shared_sql as sql
from zonewatt.plans.periods import SECOND_SPLIT_CTES, split_again
from zonewatt.plans.tables import REFRESH_MONTH, Tables
from zonewatt.plans.weather import (
    REFRESH_WEATHER_MONTH_SQL,
    REQUEST_WINDOW_CTES,
    refresh_weather_month,
)
from zonewatt.sources.csv_tables import read_csv
from zonewatt.sources.zone_map import read_zone_entries


def scan_zone_coords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the zone map file into one row per key, with its value as compact JSON."""
    return read_zone_entries(spark, Tables(spark, data_dir).zone_map_file())


def scan_weather_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a weather CSV using its header and cast the measure columns that are present."""
    path, multiline = Tables(spark, data_dir).as_csv("weather_archive")
    raw_df = read_csv(spark, path, multiline=multiline)
    return raw_df.select("obs_time", "zone", *clean_measures(raw_df))


SCAN_WEATHER_CSV_SQL = f"""
SELECT nullif(obs_time, '') AS obs_time, nullif(zone, '') AS zone, {sql.CLEAN_MEASURES}
FROM weather_archive
"""


def detect_timestamp_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the archive's time column by name and rename it to ``timestamp``."""
    return rename_time_column(Tables(spark, data_dir).read("weather_archive"))


DETECT_TIMESTAMP_COLUMN_SQL = f"""
SELECT obs_time AS timestamp, zone, {sql.MEASURES} FROM weather_archive
"""


def project_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join observations to their zones, keeping only the known measures."""
    tables = Tables(spark, data_dir)
    return join_weather_to_zones(tables.observations(), tables.zones())


PROJECT_WEATHER_SQL = f"WITH {sql.WEATHER_CTES} SELECT * FROM fetched"


def zone_weather_range_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each zone's observations within the load date range, without writing them."""
    tables = Tables(spark, data_dir)
    return tables.provider().fetch(tables.load_dates())


ZONE_WEATHER_RANGE_JOIN_SQL = f"WITH {sql.BACKFILL_CTES} SELECT * FROM backfill"


def union_weather_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union archived and current weather by column name; the archive has no ``issued_at``."""
    tables = Tables(spark, data_dir)
    current_df = get_latest_zone_weather(tables.observations(), tables.zones())
    return union_by_name([current_df, tables.archived_weather()])


UNION_WEATHER_BATCHES_SQL = f"""
WITH {sql.WEATHER_CTES}, {sql.ARCHIVE_CTES} FROM current_weather UNION ALL BY NAME FROM archived
"""


def _get_request_windows_by_kind(tables: Tables, kind: str) -> DataFrame:
    requests_df = tables.read("weather_requests").filter(col("kind") == kind)
    windows_df = resolve_request_windows(requests_df, tables.load_dates()).filter(
        "valid"
    )
    return windows_df.select("request_id", "start_date", "end_excl")


def fetch_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid download request's date range, defaulting to the load data's bounds."""
    return _get_request_windows_by_kind(Tables(spark, data_dir), "download")


FETCH_WINDOW_SQL = f"""
WITH {REQUEST_WINDOW_CTES}
SELECT request_id, start_date, end_excl FROM windows WHERE valid AND kind = 'download'
"""


def month_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid renewal request's calendar month as an end-exclusive date range."""
    return _get_request_windows_by_kind(Tables(spark, data_dir), "renew")


MONTH_WINDOW_SQL = f"""
WITH {REQUEST_WINDOW_CTES}
SELECT request_id, start_date, end_excl FROM windows WHERE valid AND kind = 'renew'
"""


def sink_weather_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill through month end instead of the last load date, and read the CSV back."""
    tables = Tables(spark, data_dir)
    path = tables.output("weather.csv")
    backfill(tables.provider(), tables.raw_load(), path, end=REFRESH_MONTH.last)
    return read_download(spark, path)


SINK_WEATHER_CSV_SQL = f"""
WITH {sql.BACKFILL_CTES}
SELECT * FROM fetched WHERE timestamp >= (SELECT start_date FROM span) AND timestamp < '2025-12-01'
"""


def refresh_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Download one month of weather to a separate CSV output and read it back."""
    tables = Tables(spark, data_dir)
    return read_download(
        spark, download_month(tables.provider(), tables.output("weather"))
    )


REFRESH_MONTH_SQL = (
    f"WITH {sql.WEATHER_CTES} SELECT * FROM fetched WHERE {sql.IN_NOVEMBER}"
)


def sink_month_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the weather table's rows per month after overwriting one month's partition."""
    grouped_by_month = refresh_weather_month(spark, data_dir).groupBy("year", "month")
    return grouped_by_month.agg(count("*").alias("n_rows"))


SINK_MONTH_REPLACE_SQL = f"""
SELECT year, month, count(*) AS n_rows FROM ({REFRESH_WEATHER_MONTH_SQL}) GROUP BY ALL
"""


def year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the year and month partition columns to each archived row."""
    archive_df = Tables(spark, data_dir).archived_weather().select("timestamp", "zone")
    return archive_df.withColumns(times.year_month())


YEAR_MONTH_SQL = f"""
WITH {sql.ARCHIVE_CTES}
SELECT timestamp, zone, year(timestamp)::INT AS year, month(timestamp)::INT AS month FROM archived
"""


def route_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each archived row with its period, or null if no period matches."""
    archive_df = Tables(spark, data_dir).archived_weather()
    return archive_df.withColumn("period", period_label(col("timestamp")))


ROUTE_PERIODS_SQL = (
    f"WITH {sql.ARCHIVE_CTES} SELECT *, {sql.PERIOD_EXPR} AS period FROM archived"
)


def sink_period_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the output after a second split overwrites only the period partitions in its input."""
    return split_again(Tables(spark, data_dir), overwrite=False)


SINK_PERIOD_PARTITIONS_SQL = f"""
WITH {SECOND_SPLIT_CTES} SELECT * REPLACE (nullif(zone, '') AS zone) FROM after_keep
"""


def sink_period_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the output after a second split that clears all existing period partitions."""
    return split_again(Tables(spark, data_dir), overwrite=True)


SINK_PERIOD_OVERWRITE_SQL = f"""
WITH {SECOND_SPLIT_CTES} SELECT * REPLACE (nullif(zone, '') AS zone) FROM after_overwrite
"""


def split_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Download weather for the load date range and partition it into custom yearly periods."""
    tables = Tables(spark, data_dir)
    date_range = tables.load_dates()
    csv_path = tables.output("weather.csv")
    output_dir = tables.output("years")
    yearly_periods = [
        Period(str(year), year)
        for year in range(date_range.first.year, date_range.last.year + 1)
    ]
    download(tables.provider(), date_range, csv_path)
    split_weather(spark, csv_path, output_dir, periods=yearly_periods, multiline=True)
    return summarize_periods(read_periods(spark, output_dir))


SPLIT_BY_PERIOD_SQL = f"""
WITH {sql.BACKFILL_CTES} SELECT year(timestamp)::VARCHAR AS period, {sql.COVERAGE_AGGS} FROM backfill GROUP BY 1
"""

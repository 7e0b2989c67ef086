"""Queries that backfill, refresh and audit per-zone weather data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from zonewatt.functions.times import year_month
from zonewatt.jobs.nightly import NightlyRun
from zonewatt.jobs.weather import (
    Provider,
    WeatherTable,
    backfill,
    read_download,
    serve_requests,
)
from zonewatt.operators import weather
from zonewatt.operators.columns import union_by_name
from zonewatt.operators.weather_requests import resolve_request_windows
from zonewatt.plans import shared_sql as sql
from zonewatt.plans.tables import FORECAST_DATE, REFRESH_MONTH, Tables
from zonewatt.schemas import MEASURES, ZONE_TIME_KEY
from zonewatt.sources.zone_map import read_zones


def init_weather_table_from_archive(tables: Tables) -> WeatherTable:
    """Initialize a weather table from the archived weather rows."""
    table = WeatherTable(tables.spark, tables.output("weather"))
    table.overwrite(tables.archived_weather())
    return table


def backfill_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each zone's hourly weather for the load date range into one sorted CSV output."""
    tables = Tables(spark, data_dir)
    provider = Provider(
        tables.observations(), read_zones(spark, tables.zone_map_file())
    )
    output_path = tables.output("weather.csv")
    backfill(provider, tables.raw_load(), output_path)
    return read_download(spark, output_path)


BACKFILL_WEATHER_SQL = f"WITH {sql.BACKFILL_CTES} SELECT * FROM backfill"


def backfill_weather_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume an incomplete backfill by appending only rows with new (zone, timestamp) keys."""
    tables = Tables(spark, data_dir)
    appended_df = init_weather_table_from_archive(tables).resume_backfill(
        tables.provider(), tables.load_dates()
    )
    return appended_df.drop("issued_at")


BACKFILL_WEATHER_RESUME_SQL = f"""
WITH {sql.LOAD_DATE_RANGE_CTES}, {sql.WEATHER_CTES}, {sql.ARCHIVE_CTES}
SELECT zone, timestamp, {sql.MEASURES}
FROM current_weather ANTI JOIN archived USING (zone, timestamp) WHERE {sql.IN_LOAD_DATE_RANGE}
"""


def current_zone_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate weather by zone and hour, storing the latest revision of each row."""
    tables = Tables(spark, data_dir)
    table = WeatherTable(spark, tables.output("weather"))
    table.overwrite(
        weather.get_latest_zone_weather(tables.observations(), tables.zones())
    )
    return table.read().select(*ZONE_TIME_KEY, "issued_at", *MEASURES)


CURRENT_ZONE_WEATHER_SQL = f"WITH {sql.WEATHER_CTES} SELECT * FROM current_weather"


def refresh_weather_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refetch one month of weather and overwrite only that month's partition."""
    tables = Tables(spark, data_dir)
    table = init_weather_table_from_archive(tables)
    table.refresh_month(tables.provider())
    weather_df = table.read().withColumns(year_month())
    return weather_df.select("year", "month", "timestamp", "zone", *MEASURES)


REFRESH_WEATHER_MONTH_SQL = f"""
WITH {sql.WEATHER_CTES}, {sql.ARCHIVE_CTES}
SELECT year(timestamp)::INT AS year, month(timestamp)::INT AS month, * FROM (
    SELECT * FROM archived WHERE NOT ({sql.IN_NOVEMBER})
    UNION ALL
    SELECT * FROM fetched WHERE {sql.IN_NOVEMBER})
"""


def upsert_weather_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert one month of weather, preserving existing rows that the provider does not return."""
    tables = Tables(spark, data_dir)
    month = (REFRESH_MONTH.first.year, REFRESH_MONTH.first.month)
    table = init_weather_table_from_archive(tables)
    table.upsert_month(tables.provider(), *month)
    return table.read_months([month]).select(*ZONE_TIME_KEY, *MEASURES, "action")


_OLD_AND_NEW_MONTH_CTES = f"""{sql.WEATHER_CTES}, {sql.ARCHIVE_CTES},
old_rows AS (SELECT zone, timestamp, {sql.MEASURES} FROM archived WHERE {sql.IN_NOVEMBER}),
new_rows AS (SELECT zone, timestamp, {sql.MEASURES} FROM current_weather WHERE {sql.IN_NOVEMBER})"""

UPSERT_WEATHER_MONTH_SQL = f"""
WITH {_OLD_AND_NEW_MONTH_CTES}
SELECT *, 'kept' AS action FROM old_rows ANTI JOIN new_rows USING (zone, timestamp)
UNION ALL
SELECT *, 'updated' FROM new_rows SEMI JOIN old_rows USING (zone, timestamp)
UNION ALL
SELECT *, 'inserted' FROM new_rows ANTI JOIN old_rows USING (zone, timestamp)
"""


def refresh_month_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a month refresh, counting added, removed, changed and unchanged hours per zone."""
    tables = Tables(spark, data_dir)
    existing_df = tables.archived_weather().filter(
        REFRESH_MONTH.contains(col("timestamp"))
    )
    return weather.diff_weather(
        existing_df, tables.provider().fetch_current(REFRESH_MONTH)
    )


_SAME_MEASURES = " AND ".join(
    f"o.{m} IS NOT DISTINCT FROM n.{m}" for m in sql.MEASURE_NAMES
)

REFRESH_MONTH_DIFF_SQL = f"""
WITH {_OLD_AND_NEW_MONTH_CTES},
compared AS (
    SELECT zone, timestamp,
        CASE WHEN count(o.zone) = 0 THEN 'added' WHEN count(n.zone) = 0 THEN 'removed'
            WHEN bool_and({_SAME_MEASURES}) THEN 'unchanged' ELSE 'changed' END AS outcome
    FROM old_rows o FULL JOIN new_rows n USING (zone, timestamp)
    WHERE zone IS NOT NULL GROUP BY 1, 2)
SELECT zone, count(*) FILTER (outcome = 'added') AS n_added,
    count(*) FILTER (outcome = 'removed') AS n_removed,
    count(*) FILTER (outcome = 'changed') AS n_changed,
    count(*) FILTER (outcome = 'unchanged') AS n_unchanged
FROM compared GROUP BY ALL
"""


def zones_without_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the zones skipped by the backfill and the month refresh, with the reason for each."""
    tables = Tables(spark, data_dir)
    provider = tables.provider()
    return union_by_name(
        provider.coverage(date_range)
        .select(lit(job_name).alias("job"), "zone", "reason")
        .dropna()
        for job_name, date_range in (
            ("download", tables.load_dates()),
            ("renew", REFRESH_MONTH),
        )
    )


ZONES_WITHOUT_WEATHER_SQL = f"""
WITH {sql.BACKFILL_CTES},
reasons AS (
    SELECT zone, CASE WHEN lat IS NULL OR lon IS NULL THEN 'bad_coords' ELSE 'no_data' END AS reason
    FROM entries)
SELECT 'download' AS job, * FROM reasons ANTI JOIN backfill USING (zone)
UNION ALL
SELECT 'renew', * FROM reasons ANTI JOIN (FROM fetched WHERE {sql.IN_NOVEMBER}) USING (zone)
"""


def zone_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the backfilled weather rows and hours per zone and in total."""
    tables = Tables(spark, data_dir)
    in_range_df = weather.filter_by_date_range(
        tables.observations(), tables.load_dates()
    )
    return weather.count_rows_by_zone(in_range_df, tables.zones())


ZONE_ROW_COUNTS_SQL = f"""
WITH {sql.BACKFILL_CTES}
SELECT zone, count(*) AS n_rows, count(DISTINCT (backfill.zone, timestamp)) AS n_hours
FROM backfill GROUP BY ROLLUP (zone)
"""


def weather_request_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each weather request's date range and month label from its overrides and defaults."""
    tables = Tables(spark, data_dir)
    return resolve_request_windows(
        tables.read("weather_requests"), tables.load_dates()
    ).drop("zone")


REQUEST_WINDOW_CTES = f"""{sql.LOAD_DATE_RANGE_CTES},
downloads AS (
    SELECT request_id,
        CASE WHEN coalesce(r.start_date, '') = '' THEN (SELECT start_date FROM span)
            ELSE {sql.parse_date("r.start_date")} END AS first_date,
        CASE WHEN coalesce(r.end_date, '') = '' THEN (SELECT end_date FROM span)
            ELSE {sql.parse_date("r.end_date")} END + 1 AS end_excl
    FROM weather_requests r WHERE kind = 'download'),
renewals AS (
    SELECT request_id,
        try(make_date(coalesce(renew_year, 2025), coalesce(renew_month, 11), 1)) AS first_date,
        last_day(first_date) + 1 AS end_excl, lower(strftime(first_date, '%Y_%b')) AS label
    FROM weather_requests
    WHERE kind = 'renew' AND coalesce(renew_year, 2025) BETWEEN 1000 AND 9999),
resolved AS (
    SELECT * FROM (FROM downloads UNION ALL BY NAME FROM renewals)
    WHERE first_date IS NOT NULL AND end_excl IS NOT NULL),
windows AS (
    SELECT request_id, kind, zone, first_date IS NOT NULL AS valid, first_date AS start_date,
        end_excl, label
    FROM weather_requests LEFT JOIN resolved USING (request_id))"""

WEATHER_REQUEST_WINDOWS_SQL = f"""
WITH {REQUEST_WINDOW_CTES} SELECT request_id, valid, start_date, end_excl, label FROM windows
"""


def weather_request_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all weather download and renewal requests, returning a status row for each."""
    tables = Tables(spark, data_dir)
    requests_df = tables.read("weather_requests")
    output_path = tables.output("extracts")
    return serve_requests(
        tables.provider(), requests_df, tables.load_dates(), output_path
    )


WEATHER_REQUEST_EXTRACTS_SQL = f"""
WITH {REQUEST_WINDOW_CTES}, {sql.WEATHER_CTES}
SELECT request_id,
    CASE WHEN NOT valid THEN 'invalid' WHEN p.zone IS NULL THEN 'unknown_zone'
        WHEN count(timestamp) = 0 THEN 'no_data' ELSE 'ok' END AS status,
    count(timestamp) AS n_rows, min(timestamp) AS first_ts, max(timestamp) AS last_ts
FROM windows w
LEFT JOIN points p ON p.zone = w.zone
LEFT JOIN fetched f ON f.zone = w.zone AND timestamp >= start_date AND timestamp < end_excl
GROUP BY request_id, valid, p.zone
"""


def nightly_run_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the five nightly jobs, restarting after the download, and summarize each job's output."""
    tables = Tables(spark, data_dir)
    output_dir = tables.output("nightly")
    nightly_run = NightlyRun(
        spark, tables.raw_load(), tables.provider(), FORECAST_DATE, output_dir
    )
    nightly_run.run(stop_after="download")
    return nightly_run.run()


NIGHTLY_RUN_RESTART_SQL = f"""
WITH {sql.BACKFILL_CTES}, {sql.model_ctes("readings")}
SELECT 'train' AS job, count(*) AS n_rows, count(DISTINCT zone) AS n_zones FROM cells
UNION ALL
SELECT 'predict', 24 * count(DISTINCT zone), count(DISTINCT zone) FROM cells
UNION ALL
SELECT 'download', count(*), count(DISTINCT zone) FROM backfill
UNION ALL
SELECT 'split', count(*), count(DISTINCT zone) FROM backfill WHERE {sql.PERIOD_EXPR} IS NOT NULL
UNION ALL
SELECT 'renew', count(*), count(DISTINCT zone) FROM fetched WHERE {sql.IN_NOVEMBER}
"""

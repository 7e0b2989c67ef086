"""Splitting the weather archive into calendar periods."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from zonewatt.jobs.split import (
    read_current_periods,
    read_periods,
    split_weather,
    write_periods,
)
from zonewatt.jobs.weather import refresh_period
from zonewatt.operators import periods
from zonewatt.operators.columns import parse_time_column, union_by_name
from zonewatt.plans import shared_sql as sql
from zonewatt.plans.tables import REFRESH_MONTH, Tables
from zonewatt.session import run_concurrently


def _split_archive(tables: Tables) -> str:
    output_dir = tables.output("weather")
    path, multiline = tables.as_csv("weather_archive")
    split_weather(tables.spark, path, output_dir, multiline=multiline)
    return output_dir


def split_weather_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition a large weather CSV by calendar period and read the outputs back."""
    return read_periods(spark, _split_archive(Tables(spark, data_dir)))


SPLIT_WEATHER_BY_PERIOD_SQL = f"WITH {sql.ARCHIVE_CTES} SELECT * FROM routed"


def renew_split_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh one month of the split output and add the next, so readers see no stale data."""
    tables = Tables(spark, data_dir)
    output_dir = _split_archive(tables)
    for month in (11, 12):
        refresh_period(tables.provider(), output_dir, 2025, month)
    return read_current_periods(spark, output_dir)


RENEW_SPLIT_MONTH_SQL = f"""
WITH {sql.ARCHIVE_CTES}, {sql.WEATHER_CTES}
SELECT * FROM routed WHERE period <> '2025_nov'
UNION ALL
SELECT lower(strftime(timestamp, '%Y_%b')), timestamp, nullif(zone, ''), {sql.MEASURES}
FROM fetched WHERE timestamp >= '2025-11-01' AND timestamp < '2026-01-01'
"""


def split_again(tables: Tables, overwrite: bool) -> DataFrame:
    """Split the archive, then a newly fetched month, into one directory and read it back."""
    output_dir = tables.output("weather")
    write_periods(tables.archived_weather(), output_dir)
    write_periods(tables.provider().fetch(REFRESH_MONTH), output_dir, overwrite)
    return read_periods(tables.spark, output_dir)


def split_weather_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the periods that remain after a second split, with and without overwrite."""
    tables = Tables(spark, data_dir)
    modes = ("keep", "overwrite")
    outputs = run_concurrently(
        spark, *(partial(split_again, tables, m == "overwrite") for m in modes)
    )
    return union_by_name(
        periods.summarize_periods(df).select(lit(mode).alias("mode"), "*")
        for mode, df in zip(modes, outputs)
    )


SECOND_SPLIT_CTES = f"""{sql.ARCHIVE_CTES}, {sql.WEATHER_CTES},
after_overwrite AS (SELECT '2025_nov' AS period, * FROM fetched WHERE {sql.IN_NOVEMBER}),
after_keep AS (
    SELECT * FROM routed ANTI JOIN after_overwrite USING (period)
    UNION ALL
    SELECT * FROM after_overwrite)"""

SPLIT_WEATHER_RERUN_SQL = f"""
WITH {SECOND_SPLIT_CTES}
SELECT 'keep' AS mode, period, {sql.COVERAGE_AGGS} FROM after_keep GROUP BY period
UNION ALL
SELECT 'overwrite', period, {sql.COVERAGE_AGGS} FROM after_overwrite GROUP BY period
"""


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count archive rows by split outcome: assigned period, unrouted or invalid timestamp."""
    return periods.count_by_split_outcome(
        parse_time_column(Tables(spark, data_dir).read("weather_archive"))
    )


SPLIT_SUMMARY_SQL = f"""
WITH {sql.ARCHIVE_CTES}
SELECT CASE WHEN timestamp IS NULL THEN 'bad_time' ELSE coalesce({sql.PERIOD_EXPR}, 'unrouted') END
    AS outcome, count(*) AS n_rows
FROM timed GROUP BY ALL
UNION ALL
SELECT 'processed', count(*) FROM archived
"""


def unrouted_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly counts of weather rows that match no period, which a split would drop."""
    return periods.count_unrouted_by_month(Tables(spark, data_dir).archived_weather())


UNROUTED_ROWS_SQL = f"""
WITH {sql.ARCHIVE_CTES}
SELECT year(timestamp)::INT AS year, month(timestamp)::INT AS month, count(*) AS n_rows
FROM archived WHERE timestamp < '2018-01-01' OR timestamp >= '2025-12-01' GROUP BY ALL
"""

"""Queries that ingest source files: load exports, weather files and the zone map."""

from pyspark.sql import DataFrame, SparkSession

from zonewatt.jobs import train
from zonewatt.operators.weather import parse_weather_fields
from zonewatt.plans import shared_sql as sql
from zonewatt.plans.tables import Tables
from zonewatt.sources import csv_files
from zonewatt.sources.deliveries import (
    LOAD_FILE_PATTERN,
    audit_load_headers,
    with_delivered_names,
)
from zonewatt.sources.zone_map import read_zones

DELIVERED_LINES_CTES = f"""{sql.csv_records_cte("load_files")},
headers AS (
    SELECT file_name, list_transform(fields, lambda name: lower(name)) AS header
    FROM records WHERE row_no = 0),
delivered AS (
    SELECT file_name AS file_path, row_no AS line_no,
        nullif(fields[list_position(header, 'datetime_beginning_ept')], '')
            AS datetime_beginning_ept,
        nullif(fields[list_position(header, 'load_area')], '') AS load_area,
        nullif(fields[list_position(header, 'mw')], '') AS mw
    FROM records JOIN headers USING (file_name)
    WHERE row_no > 0 AND file_name GLOB 'load_metered_*.csv'
        AND list_has_all(header, ['datetime_beginning_ept', 'load_area', 'mw']))"""


def read_delivered_lines(tables: Tables) -> DataFrame:
    """Read raw lines from the delivered load exports, skipping files missing a required column."""
    pattern = f"{tables.as_files('load_files')}/{LOAD_FILE_PATTERN}"
    scan = csv_files.scan_load_files(tables.spark, pattern, skip_incomplete=True)
    return with_delivered_names(scan.report_beside(tables.output("load")).numbered())


def scan_load_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read load CSVs into one raw table, allowing extra columns and any header case or order."""
    lines = read_delivered_lines(Tables(spark, data_dir))
    return lines.drop("file_path").withColumnRenamed("line_no", "row_no")


SCAN_LOAD_FILES_SQL = f"""
WITH {DELIVERED_LINES_CTES}
SELECT file_path AS file_name, line_no AS row_no, datetime_beginning_ept, load_area, mw
FROM delivered
"""


def train_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training job end to end, from a directory of CSV exports to the saved model."""
    tables = Tables(spark, data_dir)
    pattern = f"{tables.as_files('load_files')}/{LOAD_FILE_PATTERN}"
    model_path = tables.output("model.parquet")
    return train.train_from_files(spark, pattern, model_path, skip_incomplete=True)


TRAIN_FROM_FILES_SQL = f"""
WITH {DELIVERED_LINES_CTES}, {sql.load_ctes("delivered")}, {sql.model_ctes("readings")}
SELECT * FROM cells
"""


def load_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate delivered file names and headers to find files that would fail or be ignored."""
    return audit_load_headers(Tables(spark, data_dir).read("load_files"))


LOAD_HEADER_AUDIT_SQL = f"""
WITH {DELIVERED_LINES_CTES}
SELECT file_name, file_name GLOB 'load_metered_*.csv' AS matches,
    coalesce(headers.header, []) AS header,
    list_filter(['datetime_beginning_ept', 'load_area', 'mw'],
        lambda name: NOT list_contains(coalesce(headers.header, []), name)) AS missing,
    greatest(len(texts) - 1, 0) AS n_rows
FROM file_lines LEFT JOIN headers USING (file_name)
"""


def union_weather_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine weather CSV files with different time columns and measures into one table."""
    tables = Tables(spark, data_dir)
    weather_dir = tables.as_files("weather_files")
    scan = csv_files.scan_weather_files(spark, weather_dir, skip_incomplete=True)
    raw_weather = scan.report_beside(tables.output("weather")).records()
    return parse_weather_fields(
        with_delivered_names(raw_weather).drop("file_path", "line_no")
    )


_MEASURE_FIELDS = ", ".join(
    sql.parse_number(f"fields[list_position(header, '{name}')]") + f" AS {name}"
    for name in sql.MEASURE_NAMES
)

UNION_WEATHER_FILES_SQL = f"""
WITH {sql.csv_records_cte("weather_files")},
headers AS (
    SELECT file_name, fields AS header,
        CASE WHEN list_contains(fields, 'timestamp') THEN 'timestamp'
            ELSE list_filter(fields, lambda name: name ILIKE '%time%')[1] END AS time_name
    FROM records WHERE row_no = 0)
SELECT file_name, {sql.parse_timestamp("fields[list_position(header, time_name)]")} AS timestamp,
    nullif(fields[list_position(header, 'zone')], '') AS zone, {_MEASURE_FIELDS}
FROM records JOIN headers USING (file_name)
WHERE row_no > 0 AND timestamp IS NOT NULL
"""


def validate_zone_coords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the zone map file, parse each zone's coordinates and flag invalid entries."""
    return read_zones(spark, Tables(spark, data_dir).zone_map_file())


VALIDATE_ZONE_COORDS_SQL = f"""
WITH {sql.ZONES}
SELECT zone, lat, lon, lat IS NOT NULL AS valid FROM zone_coords LEFT JOIN points USING (zone)
"""

"""Building the load tables and auditing rejected records."""

from pyspark.sql import DataFrame, SparkSession

from zonewatt.jobs.ingest import CorrectedLoadTable, LoadTable, export_load, quarantine
from zonewatt.operators import load, load_audit
from zonewatt.plans import shared_sql as sql
from zonewatt.plans.tables import Tables
from zonewatt.schemas import READING_COLUMNS
from zonewatt.workspace import materialize


def ingest_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the first valid reading per zone and timestamp, ordered by file and line number."""
    tables = Tables(spark, data_dir)
    table = LoadTable(spark, tables.output("load"))
    table.ingest(tables.raw_load())
    return table.read().select(*READING_COLUMNS)


INGEST_LOAD_SQL = f"WITH {sql.LOAD} SELECT * FROM clean"


def merge_load_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge an incremental batch into the load table and report each reading's change type."""
    tables = Tables(spark, data_dir)
    history, increment = tables.history_and_increment()
    table = LoadTable(spark, tables.output("load"))
    table.ingest(history)
    table.merge(load.valid_lines(increment))
    return table.read()


MERGE_LOAD_INCREMENT_SQL = f"""
WITH {sql.LOAD},
history AS (
    SELECT DISTINCT zone, timestamp, true AS was_stored FROM lines WHERE received_at < '2025-11-01')
SELECT zone, timestamp, load_mw, file_path, line_no,
    CASE WHEN received_at < '2025-11-01' THEN 'kept'
        WHEN was_stored THEN 'replaced' ELSE 'inserted' END AS change
FROM readings LEFT JOIN history USING (zone, timestamp)
"""


def upsert_load_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the last received load per zone and timestamp, flagged if first-wins differs."""
    tables = Tables(spark, data_dir)
    table = CorrectedLoadTable(tables.session, tables.output("corrected_load"))
    for batch in tables.history_and_increment():
        table.upsert(load.valid_lines(batch))
    return table.read()


UPSERT_LOAD_CORRECTIONS_SQL = f"""
WITH {sql.LOAD}
SELECT zone, timestamp, lines.load_mw, received_at,
    count(*) OVER (PARTITION BY zone, timestamp) AS n_lines,
    lines.load_mw <> clean.load_mw AS corrected
FROM lines JOIN clean USING (zone, timestamp)
QUALIFY row_number() OVER (PARTITION BY zone, timestamp ORDER BY received_at DESC, turn DESC) = 1
"""


def export_sorted_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all clean load to CSV, globally sorted by zone and timestamp, with row numbers."""
    tables = Tables(spark, data_dir)
    return export_load(tables.clean_load(), tables.output("load.csv"))


EXPORT_SORTED_LOAD_SQL = f"""
WITH {sql.LOAD} SELECT row_number() OVER (ORDER BY zone, timestamp) AS position, * FROM clean
"""


def load_utc_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert load timestamps to UTC, recovering the repeated 01:00 hour when DST ends."""
    return load.to_utc_series(Tables(spark, data_dir).valid_lines())


LOAD_UTC_SERIES_SQL = f"""
WITH {sql.LOAD},
firsts AS (SELECT *, {sql.to_utc("timestamp")} AS instant FROM readings)
SELECT zone, instant AS timestamp_utc, timestamp, load_mw
FROM firsts WHERE {sql.to_local_time("instant")} = timestamp
UNION ALL
SELECT zone, instant + INTERVAL 1 HOUR, timestamp, lines.load_mw
FROM firsts JOIN lines USING (zone, timestamp, file_path)
WHERE lines.turn = 2 AND {sql.to_local_time("instant + INTERVAL 1 HOUR")} = timestamp
"""


def quarantine_load_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every line dropped during ingestion, with its raw values and rejection reason."""
    tables = Tables(spark, data_dir)
    return quarantine(tables.raw_load(), tables.output("quarantine"))


QUARANTINE_LOAD_LINES_SQL = f"""
WITH {sql.LOAD}
SELECT file_path, line_no,
    CASE WHEN timestamp IS NULL THEN 'bad_timestamp' WHEN zone IS NULL THEN 'missing_zone'
        WHEN load_mw IS NULL THEN 'bad_load' ELSE 'duplicate' END AS reason,
    datetime_beginning_ept, load_area, mw
FROM parsed ANTI JOIN readings USING (file_path, line_no)
"""


def load_duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conflicting duplicates, where keeping the first hides a correction or DST change."""
    return load_audit.find_duplicate_conflicts(Tables(spark, data_dir).valid_lines())


LOAD_DUPLICATE_CONFLICTS_SQL = f"""
WITH {sql.LOAD}
SELECT zone, timestamp, count(*) AS n_lines, count(DISTINCT file_path) AS n_files,
    arg_min(load_mw, turn) AS kept_mw, arg_min(file_path, turn) AS kept_file,
    min(load_mw) AS min_mw, max(load_mw) AS max_mw
FROM lines GROUP BY ALL HAVING min_mw <> max_mw
"""


def file_time_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest valid timestamp in each load file."""
    return load_audit.file_time_spans(Tables(spark, data_dir).raw_load())


FILE_TIME_SPAN_SQL = f"""
WITH {sql.LOAD}
SELECT file_path, min(timestamp) AS min_ts, max(timestamp) AS max_ts, count(*) AS n_lines
FROM parsed WHERE timestamp IS NOT NULL GROUP BY ALL
"""


def load_date_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load's date range, which sets the weather window; raise if it is empty."""
    span = materialize(load.compute_date_span(Tables(spark, data_dir).raw_load()))
    load.collect_date_range(span)
    return span


LOAD_DATE_SPAN_SQL = f"WITH {sql.LOAD_DATE_RANGE_CTES} SELECT * FROM span"


def zone_code_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile load zone codes against the zone map to find unmatched join keys."""
    tables = Tables(spark, data_dir)
    return load_audit.reconcile_zone_codes(
        tables.clean_load(), tables.read("zone_coords")
    )


ZONE_CODE_RECONCILIATION_SQL = f"""
WITH {sql.LOAD},
in_load AS (SELECT zone AS code, count(*) AS n FROM clean GROUP BY ALL),
in_map AS (
    SELECT upper({sql.strip_whitespace("zone")}) AS code, list(zone ORDER BY zone) AS spellings
    FROM zone_coords GROUP BY ALL)
SELECT code,
    CASE WHEN n IS NULL THEN 'map_only' WHEN spellings IS NULL THEN 'load_only'
        WHEN list_contains(spellings, code) THEN 'matched' ELSE 'respelled' END AS status,
    coalesce(n, 0) AS n_readings, coalesce(spellings, []) AS map_keys
FROM in_load FULL JOIN in_map USING (code)
"""


def load_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of each month's load lines received within 1, 2, 7 and 30 days."""
    return load_audit.summarize_arrival_delays(Tables(spark, data_dir).valid_lines())


LOAD_ARRIVAL_DELAYS_SQL = f"""
WITH {sql.LOAD}
SELECT year(timestamp)::INT AS year, month(timestamp)::INT AS month, within_hours,
    count(*) AS n_lines,
    count(*) FILTER (received_at <= timestamp + to_hours(within_hours)) AS n_arrived,
    n_arrived / n_lines AS share
FROM (SELECT *, unnest([24, 48, 168, 720]) AS within_hours FROM lines) GROUP BY 1, 2, 3
"""


def silent_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """List stale zones, which have stopped reporting but would still be forecast by the model."""
    return load_audit.find_stale_zones(Tables(spark, data_dir).valid_lines())


SILENT_ZONES_SQL = f"""
WITH {sql.LOAD},
last_lines AS (SELECT zone, max(timestamp) AS last_ts FROM lines GROUP BY ALL)
SELECT *, date_diff('hour', last_ts, max(last_ts) OVER ()) AS hours_silent
FROM last_lines QUALIFY hours_silent > 48
"""

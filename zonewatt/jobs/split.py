"""Partition weather data into one CSV output per calendar period."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import array, coalesce, col, count, count_if

from zonewatt.filesystem import SharedPath
from zonewatt.functions.text import null_if_missing
from zonewatt.operators.columns import parse_time_column
from zonewatt.operators.periods import (
    DEFAULT_PERIODS,
    Period,
    parse_month_periods,
    period_label,
)
from zonewatt.operators.weather import get_measure_names
from zonewatt.reporting import log
from zonewatt.schemas import WEATHER_SCHEMA
from zonewatt.sources.csv_files import validate_headers_match
from zonewatt.sources.csv_tables import read_csv, write_csv_partitions

# Partition column. It appears in directory names only, not in the data files.
PERIOD_KEY = "weather_period"


@dataclass(frozen=True)
class SplitReport:
    """Counts of rows with a valid timestamp and of rows written to each period."""

    processed: int
    written: Mapping[str, int]

    @property
    def unrouted(self) -> int:
        """Return the number of rows that matched no period."""
        return self.processed - sum(self.written.values())


def periods_folder(folder: str) -> str:
    """Return the root path of the partitions. A split modifies nothing else in ``folder``."""
    return f"{folder}/periods"


def split_weather(
    spark: SparkSession,
    in_path: str,
    folder: str,
    overwrite: bool = False,
    periods: Sequence[Period] = DEFAULT_PERIODS,
    multiline: bool = False,
    time_formats: Sequence[str] = (),
    gzip: bool = False,
) -> SplitReport:
    """Partition a weather CSV of any size and schema by period, in one pass with no shuffle.

    The time column is renamed to ``timestamp``; rows without a valid timestamp are dropped. Set
    ``multiline`` if quoted fields may contain line breaks; each file is then read by a single task.
    Files with mismatched headers are rejected, leaving the existing partitions unchanged.
    """
    if overwrite and not SharedPath(spark, in_path).has_content():
        validate_headers_match(spark, in_path)
    raw = read_csv(spark, in_path, multiline=multiline)
    cleaned = raw.withColumns(
        {name: null_if_missing(col(name)) for name in get_measure_names(raw)}
    )
    return write_periods(
        parse_time_column(cleaned, time_formats), folder, overwrite, periods, gzip
    )


def write_periods(
    weather: DataFrame,
    folder: str,
    overwrite: bool = False,
    periods: Sequence[Period] = DEFAULT_PERIODS,
    gzip: bool = False,
) -> SplitReport:
    """Overwrite the partitions that receive rows; with ``overwrite``, also delete all others."""
    labels = list(dict.fromkeys(period.label for period in periods))
    counts = (count_if(col(PERIOD_KEY) == label) for label in labels)
    metrics = Observation()
    routed = (
        weather.dropna(subset="timestamp")
        .withColumn(PERIOD_KEY, period_label(col("timestamp"), periods))
        .observe(
            metrics, count("*").alias("processed"), array(*counts).alias("written")
        )
        .dropna(subset=PERIOD_KEY)
    )
    write_csv_partitions(routed, periods_folder(folder), PERIOD_KEY, overwrite, gzip)

    written_counts = {label: n for label, n in zip(labels, metrics.get["written"]) if n}
    report = SplitReport(metrics.get["processed"], written_counts)
    log.info(
        "Processed %d rows and wrote the periods %s", report.processed, written_counts
    )
    if report.unrouted:
        log.warning(
            "%d rows lie outside all periods and were not written", report.unrouted
        )
    return report


def read_periods(
    spark: SparkSession, folder: str, schema: str = WEATHER_SCHEMA
) -> DataFrame:
    """Read all partitions using ``schema`` as the file schema, and add a ``period`` column."""
    df = read_csv(
        spark, periods_folder(folder), f"{schema}, {PERIOD_KEY} string", multiline=True
    )
    return df.select(col(PERIOD_KEY).alias("period"), "*").drop(PERIOD_KEY)


def read_current_periods(
    spark: SparkSession, folder: str, schema: str = WEATHER_SCHEMA
) -> DataFrame:
    """Like :func:`read_periods`, but single-month partitions take precedence over wider ones.

    Refreshing October 2025 adds ``2025_oct`` without rewriting ``2025_jan_oct``. This filters out
    the wider partition's stale October rows, even for zones where the refresh returned no data.
    """
    partition_dirs = SharedPath(
        spark, f"{periods_folder(folder)}/{PERIOD_KEY}=*"
    ).matching_names()
    month_periods = parse_month_periods(
        name.partition("=")[2] for name in partition_dirs
    )
    source_period = coalesce(period_label(col("timestamp"), month_periods), "period")
    return read_periods(spark, folder, schema).filter(col("period") == source_period)

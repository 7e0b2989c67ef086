"""Ingest and refresh per-zone weather from the provider's observations."""

import datetime as dt
import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from zonewatt.errors import NoDataError
from zonewatt.functions.times import DateRange, as_date
from zonewatt.jobs.split import PERIOD_KEY, periods_folder
from zonewatt.operators.load import collect_date_range, compute_date_span
from zonewatt.operators.periods import Period, period_label
from zonewatt.operators.ranking import sort_with_salting
from zonewatt.operators.weather import (
    clean_measures,
    get_latest_zone_weather,
    summarize_fetch_coverage,
    filter_by_date_range,
    upsert_weather,
    join_weather_to_zones,
)
from zonewatt.operators.weather_requests import (
    DEFAULT_MONTH,
    DEFAULT_YEAR,
    summarize_extract_status,
    with_zone_coordinates,
    extract_requested_observations,
    resolve_request_windows,
)
from zonewatt.reporting import log, log_row_preview
from zonewatt.schemas import WEATHER_SCHEMA, ZONE_TIME_KEY
from zonewatt.sources.csv_tables import read_csv, write_csv, write_csv_partitions
from zonewatt.sources.parquet_tables import MonthlyTable
from zonewatt.workspace import materialize, save_parquet


@dataclass(frozen=True)
class Provider:
    """Provider observations and the validated mapping from zones to observation points."""

    observations: DataFrame
    zones: DataFrame

    def fetch(self, dates: DateRange) -> DataFrame:
        """Return all rows per zone in the date range, including duplicates and revisions."""
        return join_weather_to_zones(
            filter_by_date_range(self.observations, dates), self.zones
        )

    def fetch_current(self, dates: DateRange) -> DataFrame:
        """Return the latest revision per zone and hour in the date range."""
        return get_latest_zone_weather(
            filter_by_date_range(self.observations, dates), self.zones
        )

    def coverage(self, dates: DateRange) -> DataFrame:
        """Return each zone's ``n_rows`` in the date range, or the ``reason`` it has none."""
        return summarize_fetch_coverage(
            filter_by_date_range(self.observations, dates), self.zones
        )

    def require_data(self, dates: DateRange, out_path: str) -> DataFrame:
        """Raise if the date range has no data; otherwise save coverage to ``<out_path>_zones``."""
        coverage = materialize(self.coverage(dates))
        log_row_preview("Skipped zones", coverage.select("zone", "reason").dropna())
        total_rows = coverage.agg(F.sum("n_rows")).first()[0]
        if not total_rows:
            raise NoDataError(
                f"No zone has weather from {dates}; check the points and dates"
            )
        log_row_preview(
            "Rows per zone", coverage.filter("n_rows > 0").drop("reason"), logging.INFO
        )
        log.info("Fetched %d weather rows from %s", total_rows, dates)
        return save_parquet(coverage, f"{out_path.rstrip('/')}_zones")


def resolve_download_dates(
    raw_load: DataFrame | None,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
    time_formats: Sequence[str] = (),
) -> DateRange:
    """Return the load data's date range, with ``start`` and ``end`` as optional overrides.

    If both bounds are given, ``raw_load`` is not read and may be ``None``.
    """
    if not (start and end):
        load_range = collect_date_range(compute_date_span(raw_load, time_formats))
        start = start or load_range.first
        end = end or load_range.last
    return DateRange(as_date(start), as_date(end))


def download(
    provider: Provider, dates: DateRange, out_path: str, gzip: bool = False
) -> DataFrame:
    """Write all zones' weather for a date range as CSV, sorted by zone and timestamp.

    Each zone's row count or skip reason is saved to ``<out_path>_zones`` and returned. If no zone
    has data, the job fails and leaves the existing output unchanged.
    """
    coverage = provider.require_data(dates, out_path)
    write_csv(sort_with_salting(provider.fetch(dates), ZONE_TIME_KEY), out_path, gzip)
    return coverage


def backfill(
    provider: Provider,
    raw_load: DataFrame | None,
    out_path: str,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
    time_formats: Sequence[str] = (),
    gzip: bool = False,
) -> DataFrame:
    """Download weather for the load data's date range; ``start`` and ``end`` override it."""
    return download(
        provider,
        resolve_download_dates(raw_load, start, end, time_formats),
        out_path,
        gzip,
    )


def download_month(
    provider: Provider,
    folder: str,
    year: int = DEFAULT_YEAR,
    month: int = DEFAULT_MONTH,
) -> str:
    """Replace one month's own CSV output, such as ``weather_2025_nov.csv``, and return its path."""
    period = Period.of_month(year, month)
    path = f"{folder}/weather_{period.label}.csv"
    download(provider, period.dates(), path)
    return path


def refresh_period(
    provider: Provider,
    folder: str,
    year: int = DEFAULT_YEAR,
    month: int = DEFAULT_MONTH,
) -> DataFrame:
    """Refetch a month into its own period partition, such as ``2025_nov``, under ``folder``.

    Wider partitions retain their rows for that month; ``read_current_periods`` filters them out.
    """
    return replace_period(provider, folder, Period.of_month(year, month))


def replace_period(
    provider: Provider, folder: str, period: Period, gzip: bool = False
) -> DataFrame:
    """Overwrite or add one period partition with refetched, sorted rows, leaving others unchanged.

    Each zone's row count or skip reason is saved to ``<folder>/<label>_zones`` and returned. If no
    zone has data, the job fails and leaves the existing output unchanged.
    """
    coverage = provider.require_data(period.dates(), f"{folder}/{period.label}")
    label = period_label(col("timestamp"), [period])
    fetched = provider.fetch(period.dates()).withColumn(PERIOD_KEY, label)
    ordered = sort_with_salting(fetched, [PERIOD_KEY, *ZONE_TIME_KEY])
    write_csv_partitions(
        ordered, periods_folder(folder), PERIOD_KEY, clear_others=False, gzip=gzip
    )
    return coverage


def read_download(spark: SparkSession, path: str) -> DataFrame:
    """Read downloaded weather, including whichever measure columns are present."""
    raw = read_csv(spark, path, multiline=True).fillna({"zone": ""})
    return raw.select(
        col("timestamp").cast("timestamp_ntz"), "zone", *clean_measures(raw)
    )


def serve_requests(
    provider: Provider, requests: DataFrame, default_dates: DateRange, out_path: str
) -> DataFrame:
    """Write the observations for each weather request and return a status per request."""
    resolved = materialize(
        with_zone_coordinates(
            resolve_request_windows(requests, default_dates), provider.zones
        )
    )
    extracts = save_parquet(
        extract_requested_observations(resolved, provider.observations), out_path
    )
    return summarize_extract_status(resolved, extracts)


class WeatherTable(MonthlyTable):
    """Per-zone weather table, partitioned by year and month.

    ``issued_at`` and ``action`` (the last upsert's operation on the row) are null when unknown.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark, path, f"{WEATHER_SCHEMA}, issued_at timestamp_ntz, action string"
        )

    def refresh_month(
        self, provider: Provider, year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH
    ) -> DataFrame:
        """Refetch and overwrite a month. Zones with no fetched data lose their rows for it.

        Each zone's row count or skip reason is returned and saved next to the table, for example
        in ``<path>_2025_nov_zones``. If no zone has data, the job fails and changes nothing.
        """
        period = Period.of_month(year, month)
        coverage = provider.require_data(period.dates(), f"{self.path}_{period.label}")
        self.overwrite_months(provider.fetch(period.dates()))
        return coverage

    def upsert_month(
        self, provider: Provider, year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH
    ) -> None:
        """Upsert a month's latest rows, retaining hours that the provider does not return."""
        updates = materialize(provider.fetch_current(DateRange.of_month(year, month)))
        self.update_months(
            [(year, month)], lambda existing: upsert_weather(existing, updates)
        )

    def resume_backfill(self, provider: Provider, dates: DateRange) -> DataFrame:
        """Append and return the latest rows for zone-hours missing from the table."""
        self.recover()
        existing_keys = (
            self.read()
            .filter(dates.contains(col("timestamp")))
            .select(*ZONE_TIME_KEY)
            .distinct()
        )
        missing = materialize(
            provider.fetch_current(dates).join(
                existing_keys, list(ZONE_TIME_KEY), "anti"
            )
        )
        self.append(missing)
        return missing

"""Standard input tables and reference dates for the named queries."""

import datetime as dt
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import concat_ws, count_if

from zonewatt.filesystem import SharedPath
from zonewatt.functions.times import DateRange, is_before
from zonewatt.jobs.train import train
from zonewatt.jobs.weather import Provider, resolve_download_dates
from zonewatt.operators.load import clean_load, filter_on_the_hour, valid_lines
from zonewatt.operators.load_weather import with_weather
from zonewatt.operators.weather import archived_weather
from zonewatt.operators.weather_requests import DEFAULT_MONTH, DEFAULT_YEAR
from zonewatt.session import tune_session_for_size
from zonewatt.sources.csv_tables import write_csv
from zonewatt.sources.deliveries import unpack_delivery
from zonewatt.sources.zone_map import validate_zones, write_zone_map
from zonewatt.workspace import create_scratch_folder

FORECAST_DATE = dt.date(2025, 11, 12)
# Inclusive start of the holdout set (by event time) and the incremental batch (by arrival time).
CUTOFF = dt.date(2025, 11, 1)
REFRESH_MONTH = DateRange.of_month(DEFAULT_YEAR, DEFAULT_MONTH)

_HOURLY_TABLES = (
    "load_readings",
    "weather_observations",
    "weather_archive",
    "weather_forecasts",
)


@dataclass(frozen=True)
class Tables:
    """Accessors for a directory of ``<name>.parquet`` tables and the job inputs built from them."""

    spark: SparkSession
    data_dir: str

    @cached_property
    def session(self) -> SparkSession:
        """Return the session used for reads, tuned for the size of the largest hourly table."""
        paths = (f"{self.data_dir}/{name}.parquet" for name in _HOURLY_TABLES)
        return tune_session_for_size(
            self.spark, max(SharedPath(self.spark, path).size() for path in paths)
        )

    def read(self, name: str) -> DataFrame:
        """Read a Parquet table without transformations."""
        return self.session.read.parquet(f"{self.data_dir}/{name}.parquet")

    def output(self, name: str) -> str:
        """Return a job output path in a new scratch directory."""
        return f"{create_scratch_folder(self.spark, 'output')}/{name}"

    def raw_load(self) -> DataFrame:
        """Read the raw metered load records."""
        return self.read("load_readings")

    def history_and_increment(self) -> tuple[DataFrame, DataFrame]:
        """Split raw records into history (received before the cutoff) and an incremental batch."""
        raw_df = self.raw_load()
        is_history = is_before(CUTOFF, "received_at")
        return raw_df.filter(is_history), raw_df.filter(~is_history)

    def valid_lines(self) -> DataFrame:
        """Return the parsed, valid load records, including duplicates."""
        return valid_lines(self.raw_load())

    def clean_load(self, by_zone: bool = False) -> DataFrame:
        """Return readings deduplicated by zone and timestamp, optionally repartitioned by zone."""
        return clean_load(self.raw_load(), by_zone)

    def hourly_load(self) -> DataFrame:
        """Return the clean readings whose timestamps are exactly on the hour."""
        return filter_on_the_hour(self.clean_load())

    def load_dates(self) -> DateRange:
        """Return the date range covered by the load data."""
        return resolve_download_dates(self.raw_load())

    def trained_model(self) -> str:
        """Train the baseline on all load data and return the path of the saved model."""
        path = self.output("model.parquet")
        train(self.raw_load(), path)
        return path

    def zones(self) -> DataFrame:
        """Return the validated zone map."""
        return validate_zones(self.read("zone_coords"))

    def observations(self) -> DataFrame:
        """Read the weather provider's raw observations."""
        return self.read("weather_observations")

    def provider(self) -> Provider:
        """Build a weather provider from the observations and the zone map."""
        return Provider(self.observations(), self.zones())

    def archived_weather(self) -> DataFrame:
        """Return the archived weather rows that have a valid timestamp."""
        return archived_weather(self.read("weather_archive"))

    def load_weather(self) -> DataFrame:
        """Enrich each clean load reading with the weather for its zone and hour."""
        return with_weather(self.clean_load(), self.observations(), self.zones())

    def as_csv(self, name: str) -> tuple[str, bool]:
        """Export a table as CSV. Return the path and whether any field contains a line break."""
        path = self.output(f"{name}.csv")
        df = self.read(name)
        metrics = Observation()
        row_text = concat_ws(
            "", *(column for column, dtype in df.dtypes if dtype == "string")
        )
        multiline_count = count_if(
            row_text.contains("\n") | row_text.contains("\r")
        ).alias("breaks")
        write_csv(df.observe(metrics, multiline_count), path)
        return path, bool(metrics.get["breaks"])

    def as_files(self, name: str) -> str:
        """Unpack a delivery table into files and return the output directory."""
        output_dir = self.output(name)
        unpack_delivery(self.read(name), output_dir)
        return output_dir

    def zone_map_file(self) -> str:
        """Export the zone map as a single JSON object and return the file path."""
        path = self.output("zone_coords.json")
        write_zone_map(self.read("zone_coords"), path)
        return path

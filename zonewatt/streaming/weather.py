"""Streaming jobs that consume weather data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from zonewatt.jobs.split import PERIOD_KEY, periods_folder
from zonewatt.operators.periods import DEFAULT_PERIODS, Period, period_label
from zonewatt.operators.ranking import last_per_key
from zonewatt.operators.weather import (
    archived_weather,
    clean_measures,
    get_latest_observations,
    get_zone_points,
)
from zonewatt.operators.weather_stats import (
    aggregate_sliding_windows,
    explode_window_starts,
)
from zonewatt.schemas import MEASURES, POINT_KEY, WEATHER_SCHEMA, ZONE_TIME_KEY
from zonewatt.sources.csv_tables import WRITE_OPTIONS, read_csv
from zonewatt.sources.parquet_tables import Days, ParquetTable
from zonewatt.sources.versioned_tables import VersionedTable
from zonewatt.streaming.base import ForeachBatchJob, StreamingJob


class PeriodRouter(StreamingJob):
    """Appends weather rows to CSV output partitioned by period. Input timestamps are strings."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        periods: Sequence[Period] = DEFAULT_PERIODS,
    ):
        super().__init__(spark, folder)
        self._periods = periods

    def writer(self, archive_df: DataFrame) -> DataStreamWriter:
        return (
            archived_weather(archive_df)
            .withColumn(PERIOD_KEY, period_label(col("timestamp"), self._periods))
            .dropna(subset=PERIOD_KEY)
            .writeStream.format("csv")
            .options(path=periods_folder(self.folder), **WRITE_OPTIONS)
            .partitionBy(PERIOD_KEY)
        )

    def result(self) -> DataFrame:
        weather_df = read_csv(
            self.spark, periods_folder(self.folder), WEATHER_SCHEMA, multiline=True
        )
        output_schema = StructType.fromDDL(f"period string, {WEATHER_SCHEMA}")
        return weather_df.withColumnRenamed(PERIOD_KEY, "period").to(output_schema)


class LatestWeather(ForeachBatchJob):
    """Maintains the latest observation per zone, ordered by observation time, then issue time.

    The state store holds one row per point and emits only the points updated by each batch.
    """

    def __init__(self, spark: SparkSession, folder: str, zones: DataFrame):
        super().__init__(spark, folder)
        self._points = get_zone_points(zones)
        schema = f"{WEATHER_SCHEMA}, issued_at timestamp_ntz"
        self._latest = ParquetTable(spark, f"{folder}/latest", schema)

    def prepare(self, observations_df: DataFrame) -> DataFrame:
        versions_df = observations_df.select(
            *POINT_KEY,
            col("time").alias("timestamp"),
            "issued_at",
            *clean_measures(observations_df),
        )
        return last_per_key(versions_df, POINT_KEY, ["timestamp", "issued_at"])

    def process(self, latest_df: DataFrame, batch_id: int) -> None:
        """Upsert the latest observation for each zone located at an updated point."""
        updates_df = latest_df.join(self._points, list(POINT_KEY)).drop(*POINT_KEY)
        self._latest.update(
            lambda stored_df: last_per_key(
                updates_df.unionByName(stored_df), ["zone"], ["timestamp", "issued_at"]
            )
        )

    def result(self) -> DataFrame:
        return self._latest.read().select(*ZONE_TIME_KEY, "issued_at", *MEASURES)


class WeatherWindows(ForeachBatchJob):
    """Maintains sliding 24-hour aggregates per point, using each observation's latest version."""

    _VERSION_SCHEMA = (
        "lat double, lon double, time timestamp_ntz, issued_at timestamp_ntz, temp double, "
        "prcp double"
    )
    _WINDOW_KEY = (*POINT_KEY, "window_start")
    _WINDOW_SCHEMA = (
        "lat double, lon double, window_start timestamp_ntz, n_hours int, min_temp double, "
        "max_temp double, prcp_sum double"
    )

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.versions = VersionedTable(
            spark,
            f"{folder}/versions",
            self._VERSION_SCHEMA,
            [*POINT_KEY, "time", "issued_at"],
            "time",
        )
        self.windows = VersionedTable(
            spark,
            f"{folder}/windows",
            self._WINDOW_SCHEMA,
            self._WINDOW_KEY,
            "window_start",
        )

    def process(self, observations_df: DataFrame, batch_id: int) -> None:
        """Store a batch and recompute only the windows that contain its observations.

        A retried batch is stored twice, which is safe because only one version per hour is used.
        """
        days = Days.of(observations_df, "time").with_neighbours(-1).with_neighbours(1)
        self.versions.upsert(observations_df)
        affected_keys_df = observations_df.select(
            *POINT_KEY, explode_window_starts().alias("window_start")
        ).distinct()
        windows_df = aggregate_sliding_windows(
            get_latest_observations(self.versions.read_history(days))
        )
        self.windows.upsert(
            windows_df.join(affected_keys_df, list(self._WINDOW_KEY), "semi")
        )

    def result(self) -> DataFrame:
        return self.windows.read()

"""Stream-stream join of load lines and weather observations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, hour, lit

from zonewatt.functions.numbers import nan_to_null
from zonewatt.functions.times import is_on_the_hour
from zonewatt.operators.load import valid_lines
from zonewatt.operators.load_weather import with_weather_join_keys
from zonewatt.schemas import (
    LINE_ORDER_COLUMNS,
    POINT_KEY,
    READING_COLUMNS,
    READING_SCHEMA,
)
from zonewatt.session import run_concurrently
from zonewatt.sources.parquet_tables import Days
from zonewatt.sources.versioned_tables import VersionedTable
from zonewatt.streaming.base import BatchLog, ForeachBatchJob
from zonewatt.streaming.load import is_late
from zonewatt.workspace import cached

_POINT_HOUR_KEY = [*POINT_KEY, "hour_utc"]
_ARRIVAL_FIELDS = "lat double, lon double, hour_utc timestamp_ntz, batch bigint"
_VERSION_FIELDS = "issued_at timestamp_ntz, temp double"
_JOIN_OUTPUT_COLUMNS = (*LINE_ORDER_COLUMNS, *READING_COLUMNS, "issued_at", "temp")


def join_by_point_and_hour(lines_df: DataFrame, versions_df: DataFrame) -> DataFrame:
    """Join stored load lines to stored weather versions on point and ``hour_utc``.

    Only days present on both sides are shuffled, partitioned by point and date because adjacent
    rows compress well. Matching the hour with a range predicate keeps it out of the shuffle key.
    """
    common_days = Days(
        Days.of(lines_df, "hour_utc").dates & Days.of(versions_df, "hour_utc").dates
    )

    def prepare_join_side(df: DataFrame, hour_col: str) -> DataFrame:
        time_columns = {
            "date": col("hour_utc").cast("date"),
            hour_col: hour("hour_utc"),
        }
        return df.filter(common_days.contains("hour_utc")).withColumns(time_columns)

    hourly_df = prepare_join_side(
        versions_df.filter(is_on_the_hour(col("hour_utc"))), "observed_hour"
    )
    same_hour = col("hour").between(col("observed_hour"), col("observed_hour"))
    return (
        prepare_join_side(lines_df, "hour")
        .join(hourly_df, [*POINT_KEY, "date"])
        .filter(same_hour)
        .select(*_JOIN_OUTPUT_COLUMNS)
    )


class LoadWeatherJoin(ForeachBatchJob):
    """Appends a row for each on-time load line joined to each on-time weather version for its hour.

    Both sides are stored with the ID of the batch in which they first arrived, and a joined row is
    emitted in the later of the two batches. Unlike a watermarked join, this drops no rows when one
    stream lags far behind the other.
    """

    def __init__(self, spark: SparkSession, folder: str, zones: DataFrame):
        super().__init__(spark, folder)

        def create_state_table(name: str, fields: str, *keys: str) -> VersionedTable:
            schema = f"{_ARRIVAL_FIELDS}, {fields}"
            return VersionedTable(spark, f"{folder}/{name}", schema, keys, "hour_utc")

        self._zones = zones
        self.lines = create_state_table("lines", READING_SCHEMA, *LINE_ORDER_COLUMNS)
        self.versions = create_state_table(
            "versions", _VERSION_FIELDS, *_POINT_HOUR_KEY, "issued_at"
        )
        self._pairs = BatchLog(
            spark, f"{folder}/pairs", f"{READING_SCHEMA}, {_VERSION_FIELDS}"
        )

    def prepare(self, raw_df: DataFrame, observations_df: DataFrame) -> DataFrame:
        on_time_df = valid_lines(raw_df).filter(~is_late()).drop("received_at")
        lines_df = with_weather_join_keys(on_time_df, self._zones).dropna(
            subset=POINT_KEY
        )
        versions_df = observations_df.filter(~is_late("time", "issued_at")).select(
            *POINT_KEY,
            col("time").alias("hour_utc"),
            "issued_at",
            nan_to_null(col("temp")).alias("temp"),
        )
        return lines_df.unionByName(versions_df, allowMissingColumns=True)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Store one batch from both streams and write the newly matched rows."""
        is_load_line = col("issued_at").isNull()
        with cached(batch_df.withColumn("batch", lit(batch_id))) as incoming_df:
            days = Days.of(incoming_df, "hour_utc")
            run_concurrently(
                self.spark,
                lambda: self.lines.insert_new(incoming_df.filter(is_load_line), days),
                lambda: self.versions.insert_new(
                    incoming_df.filter(~is_load_line).distinct(), days
                ),
            )

        is_new = col("batch") == batch_id
        lines_df = self.lines.read_history(days)
        versions_df = self.versions.read_history(days)
        new_line_matches_df = join_by_point_and_hour(
            lines_df.filter(is_new), versions_df
        )
        new_version_matches_df = join_by_point_and_hour(
            lines_df.filter(~is_new), versions_df.filter(is_new)
        )
        self._pairs.write(
            new_line_matches_df.unionByName(new_version_matches_df), batch_id
        )

    def result(self) -> DataFrame:
        return self._pairs.read().select(*_JOIN_OUTPUT_COLUMNS)

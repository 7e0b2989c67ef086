"""Streaming jobs that consume raw load lines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, trunc, when

from zonewatt.functions.numbers import integer_divide
from zonewatt.functions.times import hour_number, hours
from zonewatt.jobs.ingest import LoadTable
from zonewatt.jobs.train import IncrementalModel
from zonewatt.operators.load import (
    rejection_reason,
    filter_on_the_hour,
    parse_load_lines,
    valid_lines,
)
from zonewatt.operators.load_audit import find_invalid_lines
from zonewatt.operators.series import merge_spans
from zonewatt.schemas import (
    LINE_ORDER_COLUMNS,
    LINE_SCHEMA,
    RAW_LOAD_COLUMNS,
    READING_COLUMNS,
    ZONE_TIME_KEY,
)
from zonewatt.session import run_concurrently
from zonewatt.sources.parquet_tables import Days, MonthlyTable
from zonewatt.sources.versioned_tables import VersionedTable
from zonewatt.streaming.base import BatchLog, ForeachBatchJob
from zonewatt.workspace import cached

MAX_DELAY_HOURS = 48
SESSION_GAP_HOURS = 3


def is_late(
    event_time_col: str = "timestamp", arrival_time_col: str = "received_at"
) -> Column:
    """Flag late rows by their own timestamps, so the result is independent of batch boundaries."""
    return col(arrival_time_col) - col(event_time_col) > hours(MAX_DELAY_HOURS)


class LoadIngest(ForeachBatchJob):
    """Keeps the clean load table identical to a full ingest and quarantines invalid lines."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        string_fields = ", ".join(
            f"{name} string" for name in ("reason", *RAW_LOAD_COLUMNS)
        )
        schema = f"file_path string, line_no bigint, {string_fields}"
        self.invalid = BatchLog(spark, f"{folder}/invalid", schema)
        self.table = LoadTable(spark, f"{folder}/load")

    def process(self, raw_df: DataFrame, batch_id: int) -> None:
        text_if_invalid = {
            c: when(rejection_reason().isNotNull(), col(c)) for c in RAW_LOAD_COLUMNS
        }
        with cached(parse_load_lines(raw_df).withColumns(text_if_invalid)) as parsed_df:
            run_concurrently(
                self.spark,
                lambda: self.invalid.write(find_invalid_lines(parsed_df), batch_id),
                lambda: self.table.merge(parsed_df.dropna(subset=READING_COLUMNS)),
            )

    def result(self) -> DataFrame:
        return self.table.read().select(*READING_COLUMNS, *LINE_ORDER_COLUMNS)


class ModelUpdater(ForeachBatchJob):
    """Publishes the updated baseline model to ``model.model_path`` after every batch."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.model = IncrementalModel(spark, folder)

    def process(self, raw_df: DataFrame, batch_id: int) -> None:
        self.model.update(valid_lines(raw_df))

    def result(self) -> DataFrame:
        return self.model.read().select(
            "zone", "day_of_week", "hour", "n_readings", "load_mean"
        )


class DailyLoad(ForeachBatchJob):
    """Maintains daily totals of on-time hourly lines per zone and routes late lines to ``late``."""

    _KEY = ("zone", "date")
    _SCHEMA = "zone string, date date, n_hours int, energy_mwh double, peak_mw double, n_late bigint"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.late = BatchLog(spark, f"{folder}/late", LINE_SCHEMA)
        self.lines = VersionedTable(
            spark, f"{folder}/lines", LINE_SCHEMA, LINE_ORDER_COLUMNS
        )
        self.totals = VersionedTable(
            spark, f"{folder}/days", self._SCHEMA, self._KEY, "date"
        )

    def process(self, raw_df: DataFrame, batch_id: int) -> None:
        date_column = {"date": col("timestamp").cast("date")}
        with cached(filter_on_the_hour(valid_lines(raw_df))) as lines_df:
            days = Days.of(lines_df)
            self.late.write(lines_df.filter(is_late()), batch_id)
            self.lines.insert_new(lines_df, days)
            affected_keys_df = (
                lines_df.withColumns(date_column).select(*self._KEY).distinct()
            )
            stored_df = self.lines.read_history(days).withColumns(date_column)
            self.totals.upsert(
                _compute_daily_totals(
                    stored_df.join(affected_keys_df, list(self._KEY), "semi")
                )
            )

    def result(self) -> DataFrame:
        return self.totals.read()


def _compute_daily_totals(lines_df: DataFrame) -> DataFrame:
    first_on_time = F.min(when(~is_late(), struct(*LINE_ORDER_COLUMNS, "load_mw")))
    return (
        lines_df.groupBy(*ZONE_TIME_KEY)
        .agg(
            first_on_time["load_mw"].alias("load_mw"),
            count_if(is_late()).alias("n_late"),
        )
        .groupBy("zone", col("timestamp").cast("date").alias("date"))
        .agg(
            count("load_mw").cast("int").alias("n_hours"),
            F.sum("load_mw").alias("energy_mwh"),
            F.max("load_mw").alias("peak_mw"),
            F.sum("n_late").alias("n_late"),
        )
    )


class ReportingSessions(ForeachBatchJob):
    """Tracks continuous reporting sessions per zone. A late line can extend or merge sessions.

    Only session intervals are stored, split at month boundaries and merged on read.
    Each month records the ID of the last batch applied to it, which makes retries idempotent.
    """

    _SCHEMA = (
        "zone string, start timestamp_ntz, end timestamp_ntz, n bigint, batch bigint"
    )

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._stretches = MonthlyTable(
            spark, f"{folder}/stretches", self._SCHEMA, "start", ["zone", "start"]
        )

    def process(self, raw_df: DataFrame, batch_id: int) -> None:
        with cached(valid_lines(raw_df).select(*ZONE_TIME_KEY)) as lines_df:
            months = Days.of(lines_df).months()
            spans_df = _build_partial_sessions(lines_df)
            self._stretches.update_months(
                months, lambda stored_df: _merge_sessions(stored_df, spans_df, batch_id)
            )

    def result(self) -> DataFrame:
        sessions_df = merge_spans(self._stretches.read(), ["zone"], SESSION_GAP_HOURS)
        return sessions_df.toDF("zone", "session_start", "session_end", "n_lines")


def _build_partial_sessions(lines_df: DataFrame) -> DataFrame:
    """Pre-aggregate lines into time buckets too short to contain a session gap."""
    event_time = col("timestamp")
    return (
        lines_df.groupBy(
            "zone",
            integer_divide(hour_number(event_time), SESSION_GAP_HOURS).alias("slice"),
        )
        .agg(
            F.min(event_time).alias("start"),
            F.max(event_time).alias("end"),
            count("*").alias("n"),
        )
        .drop("slice")
    )


def _merge_sessions(
    stored_df: DataFrame, spans_df: DataFrame, batch_id: int
) -> DataFrame:
    month = trunc(col("start").cast("date"), "month")
    stored_df = stored_df.withColumn("month", month)
    spans_df = spans_df.withColumn("month", month)
    processed_months_df = (
        stored_df.filter(col("batch") == batch_id).select("month").distinct()
    )
    combined_df = spans_df.join(processed_months_df, "month", "anti").unionByName(
        stored_df.drop("batch")
    )
    merged_df = merge_spans(combined_df, ["zone", "month"], SESSION_GAP_HOURS)
    return merged_df.withColumn("batch", lit(batch_id))

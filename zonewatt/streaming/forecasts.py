"""Streaming jobs that apply a pre-trained model to an input stream."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from zonewatt.functions.times import is_before
from zonewatt.operators.baseline import Baseline
from zonewatt.operators.forecast_requests import (
    ForecastRequestHandler,
    parse_requests,
    summarize_request_status,
)
from zonewatt.operators.load import valid_lines
from zonewatt.schemas import FORECAST_SCHEMA, LINE_ORDER_COLUMNS, READING_COLUMNS
from zonewatt.sources.parquet_tables import read_existing
from zonewatt.streaming.base import BatchLog, ForeachBatchJob, StreamingJob


class ForecastAlerts(StreamingJob):
    """Appends an alert for each line on or after ``since`` that deviates from the forecast."""

    _SCHEMA = (
        "file_path string, line_no bigint, zone string, timestamp timestamp_ntz, load_mw double, "
        "pred_mw double, tier int"
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model: Baseline,
        since: dt.date,
        tolerance: float = 0.3,
    ):
        super().__init__(spark, folder)
        self._model = model
        self._since = since
        self._tolerance = tolerance
        self._alerts_path = f"{folder}/alerts"

    def writer(self, raw_df: DataFrame) -> DataStreamWriter:
        lines_df = (
            valid_lines(raw_df)
            .filter(~is_before(self._since))
            .select(*LINE_ORDER_COLUMNS, *READING_COLUMNS)
        )
        exceeds_tolerance = F.abs(
            col("load_mw") - col("pred_mw")
        ) > self._tolerance * F.abs("pred_mw")
        alerts_df = self._model.predict(lines_df).filter(exceeds_tolerance)
        return alerts_df.writeStream.format("parquet").option("path", self._alerts_path)

    def result(self) -> DataFrame:
        return read_existing(self.spark, self._SCHEMA, self._alerts_path)


class ForecastService(ForeachBatchJob):
    """Appends each request's forecast to ``answers`` exactly once, deduplicating retries."""

    _ANSWER_SCHEMA = f"request_id bigint, request_pos int, {FORECAST_SCHEMA}, tier int"
    _RECEIPT_SCHEMA = "request_id bigint, status string, n_rows bigint, n_tier2 bigint, n_tier3 bigint"

    def __init__(self, spark: SparkSession, folder: str, model: Baseline):
        super().__init__(spark, folder)
        self.answers = BatchLog(spark, f"{folder}/answers", self._ANSWER_SCHEMA)
        self._receipts = BatchLog(spark, f"{folder}/receipts", self._RECEIPT_SCHEMA)
        self._desk = ForecastRequestHandler(model)

    def process(self, requests_df: DataFrame, batch_id: int) -> None:
        """Write forecasts and statuses for requests not processed in an earlier batch."""
        pending_df = requests_df.join(
            self._receipts.read(before=batch_id), "request_id", "anti"
        )
        parsed_df = parse_requests(pending_df)
        forecasts_df = self.answers.write(self._desk.answer(parsed_df), batch_id)
        self._receipts.write(
            summarize_request_status(parsed_df, forecasts_df), batch_id
        )

    def result(self) -> DataFrame:
        return self._receipts.read()

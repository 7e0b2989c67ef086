"""Shared components for streaming jobs: input streams, checkpointing and append-only outputs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from zonewatt.sources.parquet_tables import read_existing
from zonewatt.workspace import save_parquet


def read_feed(spark: SparkSession, input_path: str, schema: str) -> DataFrame:
    """Read a directory of Parquet files as a stream, with an explicit schema."""
    return spark.readStream.schema(schema).parquet(input_path)


class StreamingJob(ABC):
    """A streaming query that stores its tables and checkpoint together under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the job.

        If ``every`` is a trigger interval such as ``"10 minutes"``, the query keeps running.
        Otherwise it processes all available data and stops.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self.writer(*streams).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        return writer.trigger(**trigger).start()

    @abstractmethod
    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the writer that connects the input streams to the job's sinks."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current output."""


class ForeachBatchJob(StreamingJob):
    """A job that applies each micro-batch to its tables using ``foreachBatch``."""

    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        return (
            self.prepare(*streams)
            .writeStream.outputMode("update")
            .foreachBatch(self.process)
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Transform the inputs into the single stream consumed by :meth:`process`."""
        return stream

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Must be idempotent, as a restart can replay the last batch."""


class BatchLog:
    """An append-only table partitioned by batch ID. A replayed batch overwrites its partition."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._path = path
        self._schema = f"{schema}, batch bigint"

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch to its partition and return the rows read back from storage."""
        return save_parquet(df, f"{self._path}/batch={batch_id}")

    def read(self, before: int | None = None) -> DataFrame:
        """Read all batches, or only those with a batch ID less than ``before``."""
        df = read_existing(self._spark, self._schema, self._path)
        return (df if before is None else df.filter(col("batch") < before)).drop(
            "batch"
        )

"""Replay historical data through a streaming job to backfill its tables before going live."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, percentile_approx
from pyspark.sql.types import StructType

from zonewatt.streaming.base import StreamingJob, read_feed
from zonewatt.workspace import PARQUET_CODEC


@dataclass(frozen=True)
class RecordedFeed:
    """A feed's historical rows, schema and optional arrival time column."""

    rows: DataFrame
    schema: str
    arrival: str | None = None

    def deliveries(self, n_batches: int) -> list[DataFrame]:
        """Split all rows into batches of roughly equal size, in arrival order if known."""
        df = self.rows.select(*StructType.fromDDL(self.schema).names)
        sort_key = col(self.arrival) if self.arrival else F.hash(*df.columns)
        boundaries = _compute_batch_boundaries(df, sort_key, n_batches)
        if not boundaries:
            return [df, *[df.limit(0)] * (n_batches - 1)]
        inner_predicates = (
            (sort_key >= low) & (sort_key < high)
            for low, high in zip(boundaries, boundaries[1:])
        )
        predicates = [
            sort_key.isNull() | (sort_key < boundaries[0]),
            *inner_predicates,
            sort_key >= boundaries[-1],
        ]
        return [df.filter(predicate) for predicate in predicates]


def _compute_batch_boundaries(
    df: DataFrame, sort_key: Column, n_batches: int
) -> list[Column]:
    """Return approximate quantile boundaries as literals to allow predicate pushdown."""
    probabilities = [i / n_batches for i in range(n_batches)]
    quantiles_df = df.agg(
        percentile_approx(sort_key, probabilities, 100).alias("points")
    )
    data_type = quantiles_df.schema["points"].dataType.elementType
    quantile_strings = (
        quantiles_df.select(col("points").cast("array<string>")).first()[0] or []
    )
    return [lit(value).cast(data_type) for value in quantile_strings[1:]]


def replay(
    job: StreamingJob, *recordings: RecordedFeed, n_batches: int = 3
) -> DataFrame:
    """Replay recorded feeds through a job in batches and return its result.

    The job stops after every batch and resumes from its checkpoint for the next. Feed ``n`` is
    read from the job's ``inbox_n`` folder, to which live files can be added afterwards.
    """
    recordings_by_path = {
        f"{job.folder}/inbox_{n}": recording for n, recording in enumerate(recordings)
    }
    for batch_dfs in zip(
        *(recording.deliveries(n_batches) for recording in recordings)
    ):
        for path, batch_df in zip(recordings_by_path, batch_dfs):
            batch_df.write.mode("append").parquet(path, compression=PARQUET_CODEC)
        streams = (
            read_feed(job.spark, path, recording.schema)
            for path, recording in recordings_by_path.items()
        )
        job.start(*streams).awaitTermination()
    return job.result()

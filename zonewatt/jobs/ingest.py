"""Jobs that build and maintain the stored load tables."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from zonewatt.operators.load import (
    deduplicate_keep_first,
    deduplicate_keep_latest,
    find_matching_stored_lines,
    valid_lines,
    find_lines_to_upsert,
)
from zonewatt.operators.load_audit import dropped_lines
from zonewatt.operators.ranking import with_global_row_number
from zonewatt.reporting import log_row_preview
from zonewatt.schemas import (
    LINE_ORDER_COLUMNS,
    LINE_SCHEMA,
    READING_COLUMNS,
    READING_SCHEMA,
    ZONE_TIME_KEY,
)
from zonewatt.sources.csv_tables import read_csv, write_csv
from zonewatt.sources.parquet_tables import Days
from zonewatt.sources.versioned_tables import VersionedTable
from zonewatt.workspace import cached, save_parquet

_CORRECTED_SCHEMA = (
    "zone string, timestamp timestamp_ntz, load_mw double, received_at timestamp_ntz, "
    "n_lines bigint, corrected boolean"
)
_EXPORT_SCHEMA = "position bigint, zone string, timestamp timestamp_ntz, load_mw double"


class LoadTable(VersionedTable):
    """The clean load table, storing the first valid line per zone and timestamp with its lineage.

    ``change`` records each reading's merge status since the last full ingest:
    ``inserted``, ``replaced`` or ``kept``.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, f"{READING_SCHEMA}, change string")

    def ingest(self, raw_df: DataFrame) -> None:
        """Overwrite the table with the valid, deduplicated readings from the raw lines."""
        self.replace(
            deduplicate_keep_first(valid_lines(raw_df)).withColumn(
                "change", lit("kept")
            )
        )

    def merge(self, lines: DataFrame) -> None:
        """Merge valid lines, reading only affected days and writing only inserts and updates.

        This operation is idempotent.
        """
        change_type = when(col("displaced_mw").isNull(), "inserted").otherwise(
            "replaced"
        )
        upserts_df = find_lines_to_upsert(self.read_history(Days.of(lines)), lines)
        self.upsert(upserts_df.withColumn("change", change_type))


class CorrectedLoadTable:
    """A load table that keeps the most recently received value for each reading.

    Each valid line is stored once, keyed by file and line number. Affected readings are recomputed
    from the stored lines, so batches can safely overlap, be replayed or be interrupted.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.lines = VersionedTable(
            spark, f"{folder}/lines", LINE_SCHEMA, LINE_ORDER_COLUMNS
        )
        self.corrected = VersionedTable(spark, f"{folder}/corrected", _CORRECTED_SCHEMA)

    def read(self) -> DataFrame:
        """Read the corrected readings."""
        return self.corrected.read()

    def upsert(self, lines: DataFrame) -> None:
        """Store a batch of valid lines and upsert the affected readings."""
        with cached(
            lines.select(*READING_COLUMNS, *LINE_ORDER_COLUMNS, "received_at")
        ) as batch_df:
            days = Days.of(batch_df)
            self.lines.insert_new(batch_df, days)
            affected_df = find_matching_stored_lines(
                self.lines.read_history(days), batch_df
            )
            self.corrected.upsert(deduplicate_keep_latest(affected_df))


def quarantine(raw_df: DataFrame, path: str) -> DataFrame:
    """Write every line dropped during ingestion with its reason, and log the count per reason."""
    dropped_df = save_parquet(dropped_lines(raw_df), path)
    log_row_preview(
        "Reasons for dropped lines", dropped_df.groupBy("reason").count(), logging.INFO
    )
    return dropped_df


def export_load(load: DataFrame, path: str) -> DataFrame:
    """Write clean load to CSV with global row numbers by zone and timestamp, then read it back."""
    write_csv(
        with_global_row_number(load.select(*READING_COLUMNS), ZONE_TIME_KEY), path
    )
    return read_csv(load.sparkSession, path, _EXPORT_SCHEMA, multiline=True).fillna(
        {"zone": ""}
    )

"""Versioned Parquet tables with atomic, incremental updates.

Each write creates a new numbered directory: ``full=7`` holds a full snapshot and ``changes=8`` only
inserted and updated rows. A version is visible once Spark commits it with a ``_SUCCESS`` marker.
Nothing is overwritten or deleted, so a failed write is safe. Concurrent writers are not supported.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from zonewatt.filesystem import SharedPath, is_complete, validate_overwrite_path
from zonewatt.operators.ranking import last_per_key
from zonewatt.schemas import ZONE_TIME_KEY
from zonewatt.sources.parquet_tables import Days, read_existing
from zonewatt.workspace import PARQUET_CODEC


class TableVersion(NamedTuple):
    """A single version directory of a table."""

    number: int
    is_full: bool
    path: str


def list_all_versions(spark: SparkSession, path: str) -> list[TableVersion]:
    """List a table's versions in write order, including uncommitted ones."""
    names = SharedPath(spark, f"{path}/{{full,changes}}=[0-9]*").matching_names()
    return sorted(
        TableVersion(int(n.split("=")[1]), n.startswith("full"), f"{path}/{n}")
        for n in names
    )


def list_active_versions(spark: SparkSession, path: str) -> list[TableVersion]:
    """List the committed versions from the latest full snapshot onward."""
    active = []
    for version in reversed(list_all_versions(spark, path)):
        if is_complete(spark, version.path):
            active.append(version)
            if version.is_full:
                break
    return active[::-1]


class VersionedTable:
    """A table with one current row per value of ``keys``. Key columns must not be null.

    Files are clustered by the date of ``time_col``, so reads filtered by date skip all other data.
    Rows are conformed to the schema on write: extra columns are dropped and missing ones are null.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str] = ZONE_TIME_KEY,
        time_col: str = "timestamp",
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self._fields = StructType.fromDDL(schema)
        self._stored_schema = f"{schema}, stored_day date, stored_version bigint"
        self._keys = list(keys)
        self._time = time_col

    def versions(self) -> list[TableVersion]:
        """List the table's active versions."""
        return list_active_versions(self.spark, self.path)

    def read(self) -> DataFrame:
        """Read the current rows. A table that was never written is empty."""
        versions = self.versions()
        df = self._scan(versions[:1])
        changes = self._scan(versions[1:])
        if len(versions) > 1:
            latest = last_per_key(changes, self._keys, ["stored_version"])
            unchanged = df.join(changes, self._keys, "anti")
            df = unchanged.unionByName(latest if len(versions) > 2 else changes)
        return df.select(*self._fields.names)

    def read_versions(self, versions: Sequence[TableVersion]) -> DataFrame:
        """Read all rows in the given versions, including superseded ones."""
        return self._scan(versions).select(*self._fields.names)

    def read_history(self, days: Days) -> DataFrame:
        """Read the rows for ``days``, including superseded ones, without a shuffle."""
        df = self._scan(self.versions())
        return df.filter(days.contains("stored_day")).select(*self._fields.names)

    def replace(self, rows: DataFrame) -> None:
        """Write a new full snapshot. ``rows`` may read from this table."""
        self._write(rows, is_full=True)

    def upsert(self, rows: DataFrame) -> None:
        """Insert or update rows by key. The input must have at most one row per key."""
        self._write(rows, is_full=False)

    def insert_new(self, rows: DataFrame, days: Days) -> None:
        """Idempotently insert rows with new keys. All rows must fall within ``days``.

        A duplicate has the same date as its original, so only rows for dates already in the table
        are shuffled for the anti join. ``rows`` is read twice.
        """
        existing = self.read_history(days)
        may_be_duplicate = (
            Days.of(existing, self._time).contains(self._time).eqNullSafe(True)
        )
        unmatched = rows.filter(may_be_duplicate).join(existing, self._keys, "anti")
        self.upsert(rows.filter(~may_be_duplicate).unionByName(unmatched))

    def compact(self) -> list[str]:
        """Compact the table into one snapshot and return the paths new readers no longer need."""
        self.replace(self.read())
        return [
            version.path for version in list_all_versions(self.spark, self.path)[:-1]
        ]

    def _scan(self, versions: Sequence[TableVersion]) -> DataFrame:
        return read_existing(
            self.spark, self._stored_schema, *(v.path for v in versions)
        )

    def _write(self, rows: DataFrame, is_full: bool) -> None:
        versions = list_all_versions(
            self.spark, validate_overwrite_path(self.spark, self.path)
        )
        next_version = versions[-1].number + 1 if versions else 1
        output_df = rows.to(self._fields).withColumns(
            {
                "stored_day": col(self._time).cast("date"),
                "stored_version": lit(next_version).cast("long"),
            }
        )
        if is_full:
            output_df = output_df.hint("rebalance", "stored_day")
        folder = f"{self.path}/{'full' if is_full else 'changes'}={next_version}"
        output_df.sortWithinPartitions("stored_day").write.parquet(
            folder, compression=PARQUET_CODEC
        )

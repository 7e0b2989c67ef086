"""Scratch tables bucketed by zone, so that per-zone operations need no further shuffle."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from zonewatt.schemas import ZONE_TIME_KEY
from zonewatt.session import get_shuffle_partitions, new_session_with_settings
from zonewatt.workspace import PARQUET_CODEC, materialize, create_scratch_folder

# More than a century of hourly readings. Larger zones should not be processed by a single task.
MAX_ZONE_ROWS = 1_000_000
# Allow bucketed joins when the join keys include other columns besides the zone.
_BUCKETED_JOIN_SETTINGS = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


def repartition_by_zone(df: DataFrame) -> DataFrame:
    """Repartition by zone to co-locate each bucket's rows, splitting skewed partitions."""
    return df.hint("rebalance", get_shuffle_partitions(df.sparkSession), "zone")


@dataclass(frozen=True)
class ZoneBuckets:
    """Materialized ``rows``, read as a bucketed table unless a zone exceeds the row limit.

    In that case they are read unbucketed, and each step shuffles by its own finer-grained keys.
    """

    rows: DataFrame
    is_bucketed: bool

    @classmethod
    def of(cls, df: DataFrame, max_zone_rows: int = MAX_ZONE_ROWS) -> "ZoneBuckets":
        """Repartition rows by zone and materialize them. Multiple tasks write a large zone."""
        return cls.of_shuffled(repartition_by_zone(df), max_zone_rows)

    @classmethod
    def of_shuffled(
        cls, df: DataFrame, max_zone_rows: int = MAX_ZONE_ROWS
    ) -> "ZoneBuckets":
        """Materialize rows already partitioned by :func:`repartition_by_zone`."""
        spark = df.sparkSession
        path = f"{create_scratch_folder(spark, 'table')}/rows"
        bucketed = _save_bucketed_table(df, path)
        if (
            bucketed.groupBy("zone")
            .count()
            .filter(col("count") > max_zone_rows)
            .isEmpty()
        ):
            return cls(bucketed, is_bucketed=True)
        return cls(spark.read.schema(df.schema).parquet(path), is_bucketed=False)

    def store(self, derived_df: DataFrame) -> DataFrame:
        """Materialize a per-zone transformation of these rows, preserving the bucketing."""
        if not self.is_bucketed:
            return materialize(derived_df)
        return _save_bucketed_table(
            derived_df,
            f"{create_scratch_folder(derived_df.sparkSession, 'table')}/rows",
        )


def _save_bucketed_table(df: DataFrame, path: str) -> DataFrame:
    """Write and reload a bucketed table. Spark needs a catalog entry, dropped after loading."""
    spark = new_session_with_settings(df.sparkSession, _BUCKETED_JOIN_SETTINGS)
    name = f"zonewatt_{uuid.uuid4().hex}"
    table = f"spark_catalog.default.{name}"
    sort_cols = [column for column in ZONE_TIME_KEY if column in df.columns]
    writer = df.write.bucketBy(get_shuffle_partitions(spark), "zone").sortBy(*sort_cols)
    writer.saveAsTable(table, format="parquet", path=path, compression=PARQUET_CODEC)
    try:
        return spark.table(table)
    finally:
        spark.sql(f"DROP TABLE {table}")

"""Storage for intermediate results that tolerates executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from zonewatt.errors import ZonewattError
from zonewatt.filesystem import SharedPath, validate_overwrite_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
PARQUET_CODEC = "zstd"

# Writes a DataFrame to a scratch table once and returns a DataFrame that reads from it.
Materializer = Callable[[DataFrame], DataFrame]


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise ZonewattError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="zonewatt-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a unique subfolder of the shared folder that is deleted when the application exits."""
    folder = (
        f"{get_shared_folder(spark).rstrip('/')}/zonewatt-{label}-{uuid.uuid4().hex}"
    )
    SharedPath(spark, folder).create_temporary_folder()
    return folder


def save_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with ``rows`` as Parquet and return a DataFrame that reads from it."""
    rows.write.parquet(
        validate_overwrite_path(rows.sparkSession, path),
        "overwrite",
        compression=PARQUET_CODEC,
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back, truncating its lineage."""
    return save_parquet(
        rows, f"{create_scratch_folder(rows.sparkSession, 'table')}/rows"
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but also preserve partitioning and row order within partitions."""
    sc = rows.sparkSession.sparkContext
    folder = get_shared_folder(rows.sparkSession)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within a ``with`` block. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()

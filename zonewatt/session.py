"""SparkSession helpers. The library works with any session and never modifies the caller's."""

import re
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Load data compresses to a few bytes per row, so parsing a file costs far more than opening it.
    "spark.sql.files.openCostInBytes": "256k",
    # Jobs share their parsing logic, so cache the generated code across jobs and batches.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# This much Parquet holds about a million readings, which need roughly 20x that size to sort.
TASK_BYTES = 8 << 20
_SIZE_LIMITS = {
    "spark.sql.files.maxPartitionBytes": TASK_BYTES,
    "spark.sql.files.openCostInBytes": TASK_BYTES // 32,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 2 * TASK_BYTES,
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings; ``spark-submit`` supplies the master."""
    builder = SparkSession.builder.appName("zonewatt").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def new_session_with_settings(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> SparkSession:
    """Create a session with the same SparkContext and config, overridden by ``settings``."""
    session = spark.newSession()
    for name, value in spark.conf.getAll.items() - session.conf.getAll.items():
        if session.conf.isModifiable(name) or not name.startswith("spark."):
            session.conf.set(name, value)
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


def tune_session_for_size(spark: SparkSession, table_bytes: int) -> SparkSession:
    """Return a session that scales the partition count with table size to avoid spills."""
    if table_bytes <= TASK_BYTES:
        return spark
    sizes = {
        name: min(get_setting_bytes(spark, name), limit)
        for name, limit in _SIZE_LIMITS.items()
    }
    n_partitions = max(get_shuffle_partitions(spark), -(-table_bytes // TASK_BYTES))
    return new_session_with_settings(
        spark, {**sizes, "spark.sql.shuffle.partitions": n_partitions}
    )


def get_setting_bytes(spark: SparkSession, name: str) -> int:
    """Parse a size setting such as ``10m`` into bytes."""
    number, unit = re.match(
        r"\s*(-?\d+)([kmgtp]?)", spark.conf.get(name).lower()
    ).groups()
    return int(number) * 1024 ** " kmgtp".index(unit or " ")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, for shuffles that must not be coalesced."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]

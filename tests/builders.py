"""Builders for small test tables from literal rows, with timestamps given as strings."""

import datetime as dt
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from zonewatt.schemas import RAW_LOAD_SCHEMA
from zonewatt.sources.zone_map import validate_zones

LOAD_SCHEMA = "zone string, timestamp timestamp_ntz, load_mw double"

_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
}


def at(time: str | dt.datetime | None, hours: float = 0) -> dt.datetime | None:
    """Return ``time`` offset by ``hours``, parsing ISO strings and passing ``None`` through."""
    time = dt.datetime.fromisoformat(time) if isinstance(time, str) else time
    return time and time + dt.timedelta(hours=hours)


def make_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table, padding short rows with trailing nulls."""
    fields = [field.split() for field in schema.split(", ")]
    rows = [[*row, *[None] * (len(fields) - len(row))] for row in rows]
    columns = {}
    for index, (name, dtype) in enumerate(fields):
        values = [
            at(row[index]) if dtype == "timestamp_ntz" else row[index] for row in rows
        ]
        columns[name] = pa.array(values, _TYPES[dtype])
    return pa.table(columns)


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from a DDL schema string and literal rows."""
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_raw_load_df(spark: SparkSession, path: str, *lines: Sequence) -> DataFrame:
    """Build raw rows for one export from ``(time, zone, load)`` and an optional arrival time."""
    return make_df(
        spark, RAW_LOAD_SCHEMA, [(path, n, *line) for n, line in enumerate(lines, 2)]
    )


def zone_map(spark: SparkSession, **coords: str | None) -> DataFrame:
    """Build a validated zone map from JSON coordinate strings."""
    return validate_zones(make_df(spark, "zone string, coords string", coords.items()))

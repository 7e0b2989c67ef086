"""Helpers for resolving, validating and parsing the columns of raw DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, stack

from zonewatt.errors import MissingColumnError
from zonewatt.functions.text import strip
from zonewatt.functions.times import parse_timestamp


def lowercase_headers(df: DataFrame) -> DataFrame:
    """Lowercase the column names without trimming them."""
    return df.toDF(*(name.lower() for name in df.columns))


def require_columns(df: DataFrame, required_columns: Iterable[str]) -> None:
    """Raise ``MissingColumnError`` listing any required columns that are missing."""
    missing = [name for name in required_columns if name not in df.columns]
    if missing:
        raise MissingColumnError(f"Missing the columns {missing}; found {df.columns}")


def rename_time_column(df: DataFrame) -> DataFrame:
    """Rename the first column with "time" in its name to ``timestamp``, unless that exists."""
    if "timestamp" in df.columns:
        return df
    for name in df.columns:
        if "time" in name.lower():
            return df.withColumnRenamed(name, "timestamp")
    raise MissingColumnError(f"No time column among {df.columns}")


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add columns like ``withColumns``, but evaluate each expensive expression only once.

    The optimizer inlines a projected expression into every filter that uses it, which would parse
    each line several times. A generator, even a single-row one, acts as an optimization barrier.
    """
    temp_names = {name: f"_computed_{name}" for name in columns}
    return (
        df.select("*", stack(lit(1), *columns.values()).alias(*temp_names.values()))
        .withColumns({name: col(temp_name) for name, temp_name in temp_names.items()})
        .drop(*temp_names.values())
    )


def parse_time_column(df: DataFrame, time_formats: Sequence[str] = ()) -> DataFrame:
    """Find the time column and parse it in place as ``timestamp``; invalid values become null."""
    ts = col("timestamp")
    stripped = rename_time_column(df).withColumn("timestamp", strip(ts.cast("string")))
    return with_columns_evaluated_once(
        stripped, {"timestamp": parse_timestamp(ts, time_formats)}
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)

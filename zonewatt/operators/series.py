"""Time series operators that partition each series into fixed-size time blocks.

A window partitioned by zone alone would put the longest history into a single task. These operators
process blocks of ``BLOCK_HOURS`` in parallel and exchange only the boundary data between blocks.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    lag,
    lead,
    lit,
    sequence,
    when,
)

from zonewatt.functions.numbers import integer_divide
from zonewatt.functions.times import hour_number, hours

BLOCK_HOURS = 13 * 7 * 24


def time_block_id(time: Column) -> Column:
    """Return the ID of the block that contains ``time``."""
    return integer_divide(hour_number(time), BLOCK_HOURS)


def with_lookback(
    rows: DataFrame,
    keys: Sequence[str],
    lookback_hours: int,
    build_window_columns: Callable[[WindowSpec], Mapping[str, Column]],
    lookup: DataFrame | None = None,
    input_columns: Sequence[Mapping[str, Column]] = (),
) -> DataFrame:
    """Add window columns that look back at most ``lookback_hours`` from each row's ``timestamp``.

    The window is ordered by hour number, so range frames are measured in hours. The trailing rows
    of each block are replicated into the next block to cover the lookback.

    ``lookup`` must have one row per key, and unmatched keys are dropped. Its values are shuffled
    once per block instead of once per row, at the cost of reading ``rows`` twice. ``input_columns``
    are columns that the window expressions depend on, added in order after the shuffle.
    """
    hour = col("_hour")
    partition_keys = [*keys, "_block"]
    source_block = integer_divide(hour, BLOCK_HOURS)
    target_blocks = sequence(
        source_block, integer_divide(hour + lookback_hours, BLOCK_HOURS)
    )
    hour_columns = {"_hour": hour_number(col("timestamp"))}
    block_rows = rows.withColumns(hour_columns).withColumn(
        "_block", explode(target_blocks)
    )
    if lookup is not None:
        block_lookup = (
            block_rows.select(*partition_keys)
            .distinct()
            .join(lookup.hint("merge"), list(keys))
        )
        block_rows = block_rows.join(
            block_lookup.hint("shuffle_hash"), partition_keys
        ).withColumns(hour_columns)
    for columns in input_columns:
        block_rows = block_rows.withColumns(columns)
    return (
        block_rows.withColumns(
            build_window_columns(Window.partitionBy(*partition_keys).orderBy(hour))
        )
        .filter(col("_block") == source_block)
        .drop("_hour", "_block")
    )


def find_time_gaps(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find consecutive distinct times, ``previous`` and ``timestamp``, more than an hour apart.

    A second window over each block's first and last rows detects cross-block gaps of any length.
    """
    time = col("timestamp")
    previous = col("previous")
    is_gap = time - previous > hours(1)
    block_window = Window.partitionBy(*keys, "_block").orderBy(time)
    boundary_window = Window.partitionBy(
        *keys, when(~col("_edge"), col("_block"))
    ).orderBy(time)
    return (
        rows.select(*keys, time, time_block_id(time).alias("_block"))
        .withColumns(
            {
                "previous": lag(time).over(block_window),
                "_next": lead(time).over(block_window),
            }
        )
        .withColumn("_edge", previous.isNull() | col("_next").isNull())
        .filter(col("_edge") | is_gap)
        .withColumn("previous", coalesce(previous, lag(time).over(boundary_window)))
        .filter(is_gap)
        .select(*keys, previous, time)
    )


def merge_spans(spans: DataFrame, keys: Sequence[str], max_gap_hours: int) -> DataFrame:
    """Merge spans (``start``, ``end``) at most ``max_gap_hours`` apart, summing their ``n``.

    Spans are first merged within each block. Only those near a boundary are merged across blocks.
    """
    start = col("start")
    end = col("end")
    max_gap = hours(max_gap_hours)
    partition_keys = [*keys, "_block"]
    block_spans = spans.withColumn(
        "_block", explode(sequence(time_block_id(start), time_block_id(end)))
    ).withColumn(
        "n", when(col("_block") == time_block_id(start), col("n")).otherwise(0)
    )
    is_within_block = time_block_id(start - max_gap) == time_block_id(end + max_gap)
    partially_merged = _merge_adjacent_spans(
        block_spans, partition_keys, max_gap
    ).withColumn("_block", when(is_within_block, col("_block")))
    return _merge_adjacent_spans(partially_merged, partition_keys, max_gap).drop(
        "_block"
    )


def _merge_adjacent_spans(
    spans: DataFrame, partition_keys: Sequence[str], max_gap: Column
) -> DataFrame:
    window = Window.partitionBy(*partition_keys).orderBy("start")
    previous_max_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_span_start = when(
        coalesce(col("start") - previous_max_end > max_gap, lit(True)), col("start")
    )
    return (
        spans.withColumn("_opening", new_span_start)
        .withColumn("start", F.max("_opening").over(window))
        .groupBy(*partition_keys, "start")
        .agg(F.max("end").alias("end"), F.sum("n").alias("n"))
    )


def running_max(
    rows: DataFrame, keys: Sequence[str], time_col: str, value_col: str
) -> DataFrame:
    """Replace ``value_col`` with its cumulative maximum per key, ordered by ``time_col``."""
    partition_keys = [*keys, "_block"]
    block_rows = rows.withColumn("_block", time_block_id(col(time_col)))
    prior_blocks_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_block_maxima = (
        block_rows.groupBy(*partition_keys)
        .agg(F.max(value_col).alias(value_col))
        .select(
            *partition_keys,
            F.max(value_col).over(prior_blocks_window).alias("_carried")
        )
    )
    block_running_max = F.max(value_col).over(
        Window.partitionBy(*partition_keys).orderBy(time_col)
    )
    return (
        block_rows.join(prior_block_maxima, partition_keys)
        .withColumn(value_col, greatest(block_running_max, "_carried"))
        .select(*rows.columns)
    )

"""Sorting, ranking and quantile operators that never need all rows of a skewed key in one task."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    from_json,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    rint,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from zonewatt.functions.numbers import clamp, integer_divide
from zonewatt.operators.joins import join_lookup
from zonewatt.workspace import checkpoint, materialize

# Groups up to this size are sorted as one array of doubles.
MAX_SORTED_VALUES = 500_000
_SKETCH_ACCURACY = 10_000
# monotonically_increasing_id stores a row's index within its partition in this many low bits.
_ROW_INDEX_BITS = 33


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the first row per key by ``order_by``, using partial aggregation before the shuffle."""
    return _extreme_per_key(df, keys, order_by, F.min)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the last row per key by ``order_by``, using partial aggregation before the shuffle."""
    return _extreme_per_key(df, keys, order_by, F.max)


def _extreme_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    other_columns = [name for name in df.columns if name not in (*keys, *order_by)]
    deduplicated_df = df.groupBy(*keys).agg(
        agg_func(struct(*order_by, *other_columns)).alias("_winner")
    )
    return deduplicated_df.select(*keys, "_winner.*").select(*df.columns)


def sort_with_salting(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Sort globally, salting the sort key so that skewed keys are split across tasks.

    Ties are broken by input partition ID, which is stable across task retries. Doubles that are
    exact tenths, as most measures are, are encoded as two-byte integers for the shuffle. Other
    values are shuffled unchanged, so the encoding is lossless.
    """
    double_columns = [
        name for name, dtype in df.dtypes if dtype == "double" and name not in order_by
    ]
    tenths = {name: col("_tenths")[index] for index, name in enumerate(double_columns)}
    encoded = array(*(_as_tenths(col(name)) for name in double_columns)).cast(
        "array<smallint>"
    )
    return (
        df.withColumns({"_task": spark_partition_id(), "_tenths": encoded})
        .withColumns(
            {name: when(tenths[name].isNull(), col(name)) for name in double_columns}
        )
        .orderBy(*order_by, "_task")
        .withColumns(
            {name: coalesce(tenths[name] / 10, name) for name in double_columns}
        )
        .drop("_task", "_tenths")
    )


def _as_tenths(value: Column) -> Column:
    """Encode a double as a smallint number of tenths, or null if it would not round-trip exactly."""
    tenths = rint(value * 10)
    preserves_sign = (value != 0) | (F.pow(value, -1) > 0)
    is_lossless = (F.abs(tenths) < 2**15) & (tenths / 10 == value) & preserves_sign
    return when(is_lossless, tenths.cast("smallint"))


def with_global_row_number(
    df: DataFrame, order_by: Sequence[str], output_column: str = "position"
) -> DataFrame:
    """Sort all rows and number them from 1, in parallel.

    The sorted partitions are checkpointed so that their collected row counts stay valid across
    task retries. The result preserves those partitions and their order.
    """
    sorted_df = checkpoint(df.orderBy(*order_by))
    partition_sizes = dict(sorted_df.groupBy(spark_partition_id()).count().collect())
    counts = (
        partition_sizes.get(partition_id, 0)
        for partition_id in range(max(partition_sizes, default=0))
    )
    offsets = from_json(lit(str(list(accumulate(counts, initial=1)))), "array<bigint>")
    row_index = monotonically_increasing_id() % (1 << _ROW_INDEX_BITS)
    indexed_df = sorted_df.withColumns(
        {"_partition": spark_partition_id(), "_index": row_index}
    )
    row_number = get(offsets, col("_partition")) + col("_index")
    return indexed_df.select(row_number.alias(output_column), *df.columns)


@dataclass(frozen=True)
class Quantile:
    """A discrete (non-interpolated) quantile at percentile ``pct``.

    If it falls exactly between two values, the lower one is used unless ``upper`` is set.
    """

    pct: int
    upper: bool = False

    def position(self, size: Column) -> Column:
        """Return the quantile's 1-based position in a group of ``size`` sorted values."""
        position = integer_divide(
            size.cast("long") * self.pct + (100 if self.upper else 99), 100
        )
        return clamp(position, 1, size)


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    quantiles: Mapping[str, Quantile],
    max_sorted_values: int = MAX_SORTED_VALUES,
) -> DataFrame:
    """Return each group's size ``n`` and one column per quantile, ignoring null values.

    Results are exact for any group size. ``df`` is scanned more than once, so materialize it first.
    """
    keys = list(keys)
    values_df = df.select(*keys, col(value_column).alias("_value")).dropna(
        subset="_value"
    )
    skewed_keys_df = (
        values_df.groupBy(*keys)
        .count()
        .filter(col("count") > max_sorted_values)
        .select(*keys)
    )
    if skewed_keys_df.isEmpty():
        return _quantiles_by_sorting(values_df, keys, quantiles)
    skewed_keys_df = materialize(skewed_keys_df)
    regular_df, skewed_df = (
        join_lookup(values_df, skewed_keys_df, keys, how) for how in ("anti", "semi")
    )
    return _quantiles_by_sorting(regular_df, keys, quantiles).unionByName(
        _quantiles_by_bracketing(skewed_df, keys, quantiles, max_sorted_values)
    )


def _quantiles_by_sorting(
    values_df: DataFrame, keys: list[str], quantiles: Mapping[str, Quantile]
) -> DataFrame:
    groups_df = values_df.groupBy(*keys).agg(
        count("*").alias("n"), sort_array(collect_list("_value")).alias("_sorted")
    )
    quantile_columns = (
        element_at("_sorted", quantile.position(col("n")).cast("int")).alias(name)
        for name, quantile in quantiles.items()
    )
    return groups_df.select(*keys, "n", *quantile_columns)


def _quantiles_by_bracketing(
    values_df: DataFrame,
    keys: list[str],
    quantiles: Mapping[str, Quantile],
    min_group_size: int,
) -> DataFrame:
    """Find each exact quantile within narrow bounds guaranteed by a ``percentile_approx`` sketch.

    Clamping values to the bounds preserves the quantile and reduces cardinality enough to locate
    it with a cumulative count.
    """
    margin = 2 / _SKETCH_ACCURACY + 2 / min_group_size
    bound_percentiles = [
        min(max(quantile.pct / 100 + sign * margin, 0.0), 1.0)
        for quantile in quantiles.values()
        for sign in (-1, 1)
    ]
    bounds_df = values_df.groupBy(*keys).agg(
        count("*").alias("n"),
        percentile_approx("_value", bound_percentiles, _SKETCH_ACCURACY).alias(
            "_bounds"
        ),
    )
    bounds = col("_bounds")
    quantile_structs = [
        struct(
            lit(name).alias("_name"),
            quantile.position(col("n")).alias("_position"),
            clamp(col("_value"), bounds[2 * index], bounds[2 * index + 1]).alias(
                "_clamped"
            ),
        )
        for index, (name, quantile) in enumerate(quantiles.items())
    ]
    cumulative_window = Window.partitionBy(*keys, "_name").orderBy("_clamped")
    candidate_value = when(
        F.sum("count").over(cumulative_window) >= col("_position"), col("_clamped")
    )
    return (
        join_lookup(values_df, materialize(bounds_df), keys)
        .select(*keys, "n", inline(array(*quantile_structs)))
        .groupBy(*keys, "n", "_name", "_position", "_clamped")
        .count()
        .withColumn("_reached", candidate_value)
        .groupBy(*keys, "n")
        .pivot("_name", list(quantiles))
        .agg(F.min("_reached"))
    )

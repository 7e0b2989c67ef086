"""A weekly load profile with iterative outlier removal for meter spikes.

A pass can only drop a cell's highest or lowest reading, so a single aggregation reduces each cell
to its extreme readings (``edge``) and the moments of the remaining ones (``core``). All passes then
run on that summary without rescanning the input.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    col,
    collect_list,
    get,
    greatest,
    least,
    lit,
    size,
    sort_array,
    sqrt,
    struct,
    when,
)

from zonewatt.functions.numbers import MW_TOLERANCE, array_sum
from zonewatt.functions.times import week_slot
from zonewatt.schemas import MODEL_KEY

MIN_READINGS_FOR_OUTLIER_REMOVAL = 3


def robust_profile(
    load: DataFrame, max_passes: int = 10, rms_threshold: float = 4.0
) -> DataFrame:
    """Compute each cell's mean load after dropping up to ``max_passes`` outliers.

    Each pass drops the reading furthest from the cell mean if its absolute residual exceeds
    ``rms_threshold`` times the zone's root mean square residual.
    """
    cells = _summarize_cells(load, max_passes)
    for _ in range(max_passes):
        cells = _drop_largest_outlier(cells, rms_threshold)
    return _with_mean(cells).select(
        *MODEL_KEY,
        "load_mean",
        "n_kept",
        (col("n_readings") - col("n_kept")).alias("n_dropped"),
    )


def _sum_squared_deviations(loads: Column, mean: Column) -> Column:
    return aggregate(
        loads, lit(0.0), lambda acc, load: acc + (load - mean) * (load - mean)
    )


def _summarize_cells(load: DataFrame, max_outliers: int) -> DataFrame:
    readings, core = col("readings"), col("core")
    tail_size = least(size(readings), lit(max_outliers))

    def load_at(index: Column) -> Column:
        return get(readings, index)["load_mw"]

    def is_extreme(reading: Column, index: Column) -> Column:
        is_low = reading["load_mw"] <= load_at(tail_size - 1) + MW_TOLERANCE
        is_high = (
            reading["load_mw"] >= load_at(size(readings) - tail_size) - MW_TOLERANCE
        )
        # Ties are dropped earliest first, so only the first max_outliers of them are candidates.
        within_tie_limit = ~reading["load_mw"].eqNullSafe(load_at(index - max_outliers))
        return (is_low | is_high) & within_tie_limit

    return (
        load.withColumns(week_slot())
        .groupBy(*MODEL_KEY)
        .agg(sort_array(collect_list(struct("load_mw", "timestamp"))).alias("readings"))
        .withColumn(
            "core",
            F.filter(readings, lambda r, index: ~is_extreme(r, index))["load_mw"],
        )
        .withColumn("core_mean", array_sum(core) / greatest(size(core), lit(1)))
        .select(
            *MODEL_KEY,
            size(readings).cast("long").alias("n_readings"),
            F.filter(readings, is_extreme).alias("edge"),
            size(core).cast("long").alias("core_n"),
            "core_mean",
            _sum_squared_deviations(core, col("core_mean")).alias("core_squares"),
        )
    )


def _with_mean(cells: DataFrame) -> DataFrame:
    total = col("core_mean") * col("core_n") + array_sum(col("edge.load_mw"))
    n_kept = col("core_n") + size("edge")
    return cells.withColumns({"n_kept": n_kept, "load_mean": total / n_kept})


def _drop_largest_outlier(cells: DataFrame, rms_threshold: float) -> DataFrame:
    extremes, loads, mean, max_residual = map(
        col, ("edge", "edge.load_mw", "load_mean", "worst")
    )
    core_squares = col("core_squares") + col("core_n") * (col("core_mean") - mean) ** 2
    zone_window = Window.partitionBy("zone")
    rms = sqrt(F.sum("squares").over(zone_window) / F.sum("n_kept").over(zone_window))
    should_drop = (col("n_kept") >= MIN_READINGS_FOR_OUTLIER_REMOVAL) & (
        max_residual > col("limit")
    )
    tied = F.filter(
        extremes, lambda r: F.abs(r["load_mw"] - mean) >= max_residual - MW_TOLERANCE
    )
    remaining = F.filter(extremes, lambda r: r["timestamp"] != col("dropped_at"))
    return (
        _with_mean(cells)
        .withColumns(
            {
                "squares": core_squares + _sum_squared_deviations(loads, mean),
                "worst": greatest(array_max(loads) - mean, mean - array_min(loads)),
            }
        )
        .withColumn("limit", rms_threshold * rms + MW_TOLERANCE)
        .withColumn("dropped_at", when(should_drop, array_min(tied["timestamp"])))
        .withColumn(
            "edge", when(col("dropped_at").isNull(), extremes).otherwise(remaining)
        )
        .select(*cells.columns)
    )

"""Seasonal exponential smoothing of each zone's load, with a level and 24 hourly offsets.

The updates are sequential but linear, so a block of readings reduces to one state transition
matrix. The matrices are computed in parallel, then applied in time order for each zone.
"""

import datetime as dt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
    transform,
    zip_with,
)

from zonewatt.functions.numbers import array_sum
from zonewatt.operators.forecast import expand_to_hours, expand_to_dates
from zonewatt.operators.series import time_block_id

# State vector layout: the offsets for hours 0 to 23, then the level, then a constant 1.
_LEVEL_INDEX = 24
_CONSTANT_INDEX = 25
_STATE_SIZE = 26
# Maximum number of blocks processed at once, regardless of the Arrow batch size.
_BLOCKS_PER_BATCH = 512


def smoothed_forecast(
    hourly: DataFrame, date: dt.date, level_gain: float = 0.05, offset_gain: float = 0.2
) -> DataFrame:
    """Forecast the 24 hours of ``date`` as each zone's final level plus the hour's final offset.

    The level is initialized to the zone's first load. Each reading then updates the level and its
    hour's offset by the respective gain times the forecast error.
    """
    readings = col("readings")
    reading = struct("timestamp", F.hour("timestamp").alias("hour"), "load_mw")
    matrix = _make_block_matrix_fn(level_gain, offset_gain)(
        readings["hour"], readings["load_mw"]
    )
    blocks = (
        hourly.groupBy("zone", time_block_id(col("timestamp")).alias("block"))
        .agg(sort_array(collect_list(reading)).alias("readings"))
        .select(
            "zone",
            "block",
            readings[0]["load_mw"].alias("first_mw"),
            matrix.alias("matrix"),
        )
    )
    initial_state = concat(
        lit([0.0] * 24), array(col("blocks")[0]["first_mw"], lit(1.0))
    )
    states = (
        blocks.groupBy("zone")
        .agg(
            sort_array(collect_list(struct("block", "first_mw", "matrix"))).alias(
                "blocks"
            )
        )
        .select(
            "zone",
            aggregate("blocks.matrix", initial_state, _apply_matrix).alias("state"),
        )
    )
    state = col("state")
    return expand_to_hours(expand_to_dates(states, [date])).select(
        "zone",
        "timestamp",
        (state[_LEVEL_INDEX] + state[F.hour("timestamp")]).alias("pred_mw"),
    )


def _apply_matrix(state: Column, matrix: Column) -> Column:
    def row_dot_product(_: Column, index: Column) -> Column:
        row = F.slice(matrix, index * _STATE_SIZE + 1, _STATE_SIZE)
        return array_sum(zip_with(row, state, lambda weight, value: weight * value))

    return transform(state, row_dot_product)


def _make_block_matrix_fn(level_gain: float, offset_gain: float):
    """Build a UDF that reduces blocks to row-major transition matrices without copying readings."""

    def update_matrices(hours: pa.Array, loads: pa.Array, matrices: np.ndarray) -> None:
        lengths = hours.value_lengths().to_numpy()
        starts = np.cumsum(lengths) - lengths
        all_hours = np.asarray(hours.flatten())
        all_loads = np.asarray(loads.flatten())
        for step in range(lengths.max()):
            active = np.flatnonzero(lengths > step)
            hour = all_hours[starts[active] + step]
            error = -matrices[active, _LEVEL_INDEX] - matrices[active, hour]
            error[:, _CONSTANT_INDEX] += all_loads[starts[active] + step]
            matrices[active, _LEVEL_INDEX] += level_gain * error
            matrices[active, hour] += offset_gain * error

    @arrow_udf("array<double>")
    def compute_block_matrices(hours: pa.Array, loads: pa.Array) -> pa.Array:
        matrices = np.tile(np.eye(_STATE_SIZE), (len(hours), 1, 1))
        for start in range(0, len(hours), _BLOCKS_PER_BATCH):
            chunk = slice(start, start + _BLOCKS_PER_BATCH)
            update_matrices(hours[chunk], loads[chunk], matrices[chunk])
        offsets = pa.array(np.arange(len(hours) + 1) * _STATE_SIZE**2, pa.int32())
        return pa.ListArray.from_arrays(offsets, matrices.ravel())

    return compute_block_matrices

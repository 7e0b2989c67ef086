"""Tests for peak memory usage when smoothing a batch of blocks."""

import tracemalloc

import numpy as np
import pyarrow as pa

from zonewatt.learning.smoothing import _make_block_matrix_fn


def test_block_reduction_does_not_copy_input_batch(spark):
    n_blocks, block_size = 1_100, 960
    offsets = pa.array(np.arange(n_blocks + 1) * block_size, pa.int32())
    hours = pa.ListArray.from_arrays(
        offsets, np.arange(n_blocks * block_size, dtype=np.int32) % 24
    )
    loads = pa.ListArray.from_arrays(
        offsets, np.repeat(np.arange(1.0, n_blocks + 1), block_size)
    )
    reduce_blocks = _make_block_matrix_fn(0.05, 0.2).func
    tracemalloc.start()
    try:
        matrices = reduce_blocks(hours, loads)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < matrices.nbytes + loads.nbytes / 4
    level_coeffs = np.asarray(matrices.flatten()).reshape(n_blocks, 26, 26)[:, 24]
    steady_state = np.arange(1.0, n_blocks + 1)
    assert np.allclose(
        level_coeffs[:, 24] * steady_state + level_coeffs[:, 25], steady_state
    )

"""Skew-tolerant all-pairs comparison within buckets of any size.

Oversized buckets are hash-partitioned into blocks, and each pair of blocks forms a tile that any
task can process. Each pair of rows is compared in exactly one tile, and a tile contains at most
two blocks.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from zonewatt.llm.tasks import ship_package_to_workers
from zonewatt.operators.joins import join_lookup
from zonewatt.workspace import materialize


class TileBatch(NamedTuple):
    """A batch of complete tiles, stored contiguously in ``rows``.

    Tile ``i`` pairs rows ``starts[i]:middles[i]`` with rows ``middles[i]:stops[i]``. If
    ``starts[i] == middles[i]``, the tile's rows are paired with each other.
    """

    rows: pa.Table
    starts: np.ndarray
    middles: np.ndarray
    stops: np.ndarray


def map_tiles(
    df: DataFrame,
    block_rows: int,
    compare_fn: Callable[[TileBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``compare_fn`` to the tiles of each ``bucket``. ``node`` must be unique per bucket.

    ``df`` is evaluated twice, so it should be cheap to compute.
    """
    ship_package_to_workers(df.sparkSession)
    block_counts_df = df.groupBy("bucket").agg(
        ceil(count("*") / block_rows).alias("blocks")
    )
    oversized_buckets_df = materialize(block_counts_df.filter(col("blocks") > 1))
    n_blocks = coalesce("blocks", lit(1))
    block = pmod(xxhash64("node"), n_blocks)
    other_block = col("other")
    tiled_df = (
        join_lookup(df, oversized_buckets_df, ["bucket"], "left")
        .withColumn("other", explode(sequence(lit(0), n_blocks - 1)))
        .select(
            *df.columns,
            (least(block, other_block) * n_blocks + greatest(block, other_block)).alias(
                "tile"
            ),
            (block >= other_block).alias("is_second"),
        )
    )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(compare_fn, _iter_complete_tiles(batches))

    return (
        tiled_df.repartition("bucket", "tile")
        .sortWithinPartitions("bucket", "tile", "is_second")
        .mapInArrow(process_partition, schema)
    )


def _iter_complete_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[TileBatch]:
    """Rebatch a sorted stream, buffering each batch's last tile until it is complete."""
    buffered = []
    for batch in batches:
        rows = pa.Table.from_batches([*buffered, batch])
        last_tile_start = _find_tile_starts(rows)[-1]
        if last_tile_start:
            yield _build_tile_batch(rows[:last_tile_start])
        buffered = rows[last_tile_start:].to_batches()
    if buffered:
        yield _build_tile_batch(pa.Table.from_batches(buffered))


def _find_tile_starts(rows: pa.Table) -> np.ndarray:
    buckets = rows["bucket"].to_numpy()
    tiles = rows["tile"].to_numpy()
    return np.flatnonzero(
        np.r_[True, (buckets[1:] != buckets[:-1]) | (tiles[1:] != tiles[:-1])]
    )


def _build_tile_batch(rows: pa.Table) -> TileBatch:
    starts = _find_tile_starts(rows)
    first_block_sizes = np.add.reduceat(
        ~rows["is_second"].to_numpy(), starts, dtype=np.int64
    )
    return TileBatch(
        rows, starts, starts + first_block_sizes, np.r_[starts[1:], len(rows)]
    )

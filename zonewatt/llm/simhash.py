"""Near-duplicate text detection using SimHash with bit-sliced fingerprint comparison.

Fingerprints are deduplicated, then bucketed so that any two within the Hamming radius share a
bucket (Manku, Jain and Das Sarma, 2007), which makes the search exact. Within a bucket they are
stored as bit planes, so each machine word compares one fingerprint with 64 others.
"""

from collections.abc import Iterator
from itertools import combinations, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    explode,
    lit,
    row_number,
    struct,
    to_json,
    xxhash64,
)
from xxhash import xxh64_intdigest

from zonewatt.llm.groups import LocalUnionFind, connected_components
from zonewatt.llm.rows import unique_column_names
from zonewatt.llm.tasks import apply_text_udf
from zonewatt.llm.tiles import TileBatch, map_tiles
from zonewatt.operators.joins import join_lookup
from zonewatt.workspace import materialize

HASH_SEED = 42
BLOCK_ROWS = 16_384

_ALL_LANES = ~np.uint64(0)
_HASHES_PER_BATCH = 32_768
_BLOCKS_PER_BATCH = 16_384
# Fingerprints in a bucket share runs of adjacent bits. A strided plane order spreads those out.
_PLANE_ORDER = (np.arange(64) * 13 % 64).reshape(8, 4, 2)
_MAX_KEY_PIECES = 3


def fingerprint(text: bytes, shingle_words: int = 4) -> int:
    """Compute the signed 64-bit SimHash of a text by bitwise majority vote of its shingle hashes.

    ASCII letters are lowercased and words are split on ASCII whitespace. A text shorter than
    ``shingle_words`` is treated as a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shifted_words = (words[start:] for start in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted_words))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), dtype="<u8")
    votes = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), _HASHES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _HASHES_PER_BATCH].view(np.uint8))
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * votes > len(hashes)).tobytes(), "little", signed=True
    )


def assign_simhash_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    radius: int = 4,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Group documents (``doc_id``, ``text``) into connected components of near duplicates.

    Two documents are linked if their fingerprints are within Hamming distance ``radius``.
    Returns one row per input row, including duplicates: ``doc_id``, ``text_hash``, ``fingerprint``,
    ``group`` (the component's minimum fingerprint) and ``component_id`` (its minimum non-null id).
    Null and blank texts have fingerprint 0 and are linked like any other text. Other columns are
    ignored, and empty input produces an empty result.
    """
    if shingle_words < 1 or not 0 <= radius < 32:
        raise ValueError("A shingle needs a word, and the radius must be from 0 to 31")

    def compute_fingerprints(texts: list[bytes]) -> list[int]:
        return [fingerprint(text, shingle_words) for text in texts]

    fingerprints_df = materialize(
        docs.select(
            "doc_id",
            xxhash64("text").alias("text_hash"),
            apply_text_udf(
                docs.sparkSession, compute_fingerprints, "bigint", col("text")
            ).alias("fingerprint"),
        )
    )
    nodes = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    roots = connected_components(_build_edges(nodes, radius, block_rows)).toDF(
        "fingerprint", "root"
    )
    groups_df = materialize(
        join_lookup(nodes, roots, ["fingerprint"], "left").select(
            "fingerprint", "first_id", coalesce("root", "fingerprint").alias("group")
        )
    )
    component_ids_df = materialize(
        groups_df.groupBy("group").agg(F.min("first_id").alias("component_id"))
    )
    components_df = groups_df.join(component_ids_df, "group")
    return fingerprints_df.join(components_df, "fingerprint").select(
        *fingerprints_df.columns, "group", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each :func:`assign_simhash_groups` group.

    Ties on id are broken by the hash of the text, then by a hash of the other columns.
    """
    join_key, rank_col = unique_column_names(docs, "key", "place")
    # A plain join key lets the join reuse the window's partitioning, so texts are shuffled once.
    canonical_keys_df = (
        assign_simhash_groups(docs, shingle_words, radius)
        .filter(col("doc_id").eqNullSafe(col("component_id")))
        .groupBy("group")
        .agg(F.min("doc_id").alias("doc_id"), F.min("text_hash").alias("text_hash"))
        .select(concat_ws(" ", "text_hash", "doc_id").alias(join_key))
    )
    tiebreak_hash = xxhash64(to_json(struct("*").dropFields("text")))
    return (
        docs.withColumn(rank_col, tiebreak_hash)
        .withColumn(join_key, concat_ws(" ", xxhash64("text"), "doc_id"))
        .withColumn(
            rank_col, row_number().over(Window.partitionBy(join_key).orderBy(rank_col))
        )
        .filter(col(rank_col) == 1)
        .join(materialize(canonical_keys_df), join_key)
        .drop(join_key, rank_col)
    )


def choose_bucket_masks(
    radius: int, n_fingerprints: int, block_rows: int = BLOCK_ROWS
) -> list[int]:
    """Choose bit masks such that fingerprints within ``radius`` match under at least one mask.

    When split into ``radius + k`` segments, such fingerprints match on at least ``k``. A larger
    ``k`` gives more hash tables with smaller buckets, so it is increased, up to
    ``_MAX_KEY_PIECES``, until an average bucket fits in one block.
    """
    for n_key_segments in range(1, _MAX_KEY_PIECES + 1):
        n_segments = radius + n_key_segments
        if n_fingerprints <= block_rows * 2 ** (64 // n_segments * n_key_segments):
            break
    boundaries = [64 * segment // n_segments for segment in range(n_segments + 1)]
    segment_masks = [(1 << stop) - (1 << start) for start, stop in pairwise(boundaries)]
    return [sum(key_masks) for key_masks in combinations(segment_masks, n_key_segments)]


def find_close_pairs(
    fingerprints: np.ndarray, starts: np.ndarray, stops: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs within Hamming distance ``radius``, in batches of bounded size.

    Row ``i`` is compared with the rows in ``starts[i]:stops[i]``.
    """
    planes = _to_bit_planes(fingerprints)
    n_blocks = np.where(stops > starts, (stops - 1) // 64 - starts // 64 + 1, 0)
    end_offsets = np.cumsum(n_blocks)
    for batch_start in range(0, n_blocks.sum(), _BLOCKS_PER_BATCH):
        flat_indices = np.arange(
            batch_start, min(batch_start + _BLOCKS_PER_BATCH, end_offsets[-1])
        )
        probes = np.searchsorted(end_offsets, flat_indices, side="right")
        blocks = starts[probes] // 64 + flat_indices - (end_offsets - n_blocks)[probes]
        skipped_low = np.maximum(starts[probes] - 64 * blocks, 0).astype(np.uint64)
        skipped_high = np.maximum(64 * blocks + 64 - stops[probes], 0).astype(np.uint64)
        lanes = (_ALL_LANES << skipped_low) & (_ALL_LANES >> skipped_high)

        active_indices, lanes = _match_lanes_within_radius(
            planes, fingerprints[probes], blocks, lanes, radius
        )
        set_bits = np.flatnonzero(
            np.unpackbits(lanes.view(np.uint8), bitorder="little")
        )
        match_indices = active_indices[set_bits // 64]
        yield probes[match_indices], 64 * blocks[match_indices] + set_bits % 64


def _to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into bit planes.

    Lane ``i`` of ``planes[bit, block]`` holds that bit of row ``64 * block + i``.
    """
    padded = np.pad(fingerprints, (0, -len(fingerprints) % 64))
    bits = np.unpackbits(padded.view(np.uint8), bitorder="little").reshape(-1, 64)
    return np.packbits(bits.T.copy(), axis=1, bitorder="little").view(np.uint64)


def _match_lanes_within_radius(
    planes: np.ndarray,
    probes: np.ndarray,
    blocks: np.ndarray,
    lanes: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each probe with its block's active lanes; return matching indices and lane masks.

    ``counters[d]`` holds bit ``d`` of 64 Hamming distance counters. They are biased so that a
    distance above ``radius`` overflows, which clears its lane. Blocks with no active lanes are
    pruned.
    """
    n_bits = max(radius.bit_length(), 1)
    bias = (1 << n_bits) - 1 - radius
    counters = [
        np.full_like(lanes, _ALL_LANES * (bias >> d & 1)) for d in range(n_bits)
    ]
    indices = np.arange(len(lanes))
    for plane_pairs in _PLANE_ORDER:
        for pair in plane_pairs:
            diff_a, diff_b = (
                planes[b].take(blocks) ^ (-(probes >> b & 1)).view(np.uint64)
                for b in pair
            )
            # A carry-save adder adds two planes to the least significant bit at once.
            half_sum = diff_a ^ diff_b
            counters[0], carry = counters[0] ^ half_sum, (diff_a & diff_b) | (
                counters[0] & half_sum
            )
            for d in range(1, n_bits):
                counters[d], carry = counters[d] ^ carry, counters[d] & carry
            lanes = lanes & ~carry
        active = np.flatnonzero(lanes)
        indices, probes, blocks, lanes, *counters = (
            array[active] for array in (indices, probes, blocks, lanes, *counters)
        )
        if not len(active):
            break
    return indices, lanes


def _build_edges(nodes: DataFrame, radius: int, block_rows: int) -> DataFrame:
    """Build a sparse edge list that connects all distinct fingerprints within ``radius``."""

    def bucket_key(table_index: int, mask: int) -> Column:
        signed_mask = mask - (mask >> 63 << 64)
        return xxhash64(lit(table_index), col("fingerprint").bitwiseAND(signed_mask))

    def find_tile_edges(tiles: TileBatch) -> pa.RecordBatch:
        fingerprints = tiles.rows["node"].to_numpy()
        indices = np.arange(len(fingerprints))
        starts, middles, stops = (
            np.repeat(offsets, tiles.stops - tiles.starts) for offsets in tiles[1:]
        )
        search_starts = np.select(
            [starts == middles, indices < middles], [indices + 1, middles], stops
        )
        union_find = LocalUnionFind(len(fingerprints))
        for left, right in find_close_pairs(fingerprints, search_starts, stops, radius):
            union_find.link(left, right)
        roots = union_find.smallest(fingerprints)
        return pa.record_batch({"node": fingerprints, "root": roots}).filter(
            roots != fingerprints
        )

    masks = choose_bucket_masks(radius, nodes.count(), block_rows)
    buckets = explode(F.array(*(bucket_key(i, mask) for i, mask in enumerate(masks))))
    bucketed_df = nodes.select(
        buckets.alias("bucket"), col("fingerprint").alias("node")
    )
    return map_tiles(
        bucketed_df, block_rows, find_tile_edges, "node bigint, root bigint"
    )

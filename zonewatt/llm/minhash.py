"""Near-duplicate clustering of sampled texts using fixed-size MinHash sketches."""

import numpy as np
from xxhash import xxh32_intdigest

from zonewatt.llm.groups import LocalUnionFind

SKETCH_SIZE = 64

_SHINGLE_WORDS = 3
_MIN_JACCARD_SIMILARITY = 0.5
_HASHES_PER_BATCH = 4_096
_HASH_MULTIPLIERS = np.array(
    [[xxh32_intdigest(bytes([n])) | 1] for n in range(SKETCH_SIZE)], np.uint32
)


def sketch(text: str) -> bytes:
    """Compute the MinHash sketch of a text's word shingles using ``SKETCH_SIZE`` permutations."""
    words = text.encode().split()
    shingles = zip(*(words[start:] for start in range(min(_SHINGLE_WORDS, len(words)))))
    hashes = np.fromiter(map(xxh32_intdigest, map(b" ".join, shingles)), np.uint32)
    min_hashes = np.full(SKETCH_SIZE, ~np.uint32(0))
    for start in range(0, len(hashes), _HASHES_PER_BATCH):
        min_hashes = np.minimum(
            min_hashes,
            (_HASH_MULTIPLIERS * hashes[start : start + _HASHES_PER_BATCH]).min(axis=1),
        )
    return min_hashes.tobytes()


def group_near_duplicates(sketches: list[bytes]) -> list[int]:
    """Label each sketch with the smallest index in its connected component of near-duplicates.

    Sketches are sorted by each two-hash LSH band and only adjacent ones are compared, so a large
    cluster of duplicates costs no more than the same number of distinct texts.
    """
    hashes = np.frombuffer(b"".join(sketches), np.uint32).reshape(-1, SKETCH_SIZE)
    union_find = LocalUnionFind(len(hashes))
    for band in hashes.view(np.uint64).T:
        order = np.argsort(band, kind="stable")
        left, right = order[:-1], order[1:]
        is_similar = (hashes[left] == hashes[right]).mean(
            axis=1
        ) >= _MIN_JACCARD_SIMILARITY
        union_find.link(left[is_similar], right[is_similar])
    return union_find.smallest(np.arange(len(hashes))).tolist()

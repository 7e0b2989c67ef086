"""Tests for SimHash fingerprints and grouping against per-bit and all-pairs references."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from xxhash import xxh64

from tests.builders import make_df
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    generate_text,
    brute_force_components,
    with_conflicting_columns,
)
from zonewatt.llm import queries
from zonewatt.llm.groups import connected_components
from zonewatt.llm.simhash import (
    choose_bucket_masks,
    find_close_pairs,
    drop_near_duplicates,
    fingerprint,
    assign_simhash_groups,
)


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    starts = range(max(len(words) - 3, min(len(words), 1)))
    hashes = [
        xxh64(" ".join(words[n : n + 4]).encode(), seed=42).intdigest() for n in starts
    ]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def reference_groups(docs):
    ids = [doc_id for doc_id, _ in docs]
    fingerprints = [reference_fingerprint(text) for _, text in docs]
    components = brute_force_components(
        ids, lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    )
    return sorted(zip(ids, (f"{fp:016x}" for fp in fingerprints), components))


@settings(deadline=None)
@given(st.text("aBÉ \t\n\x0b\x1c\x85\xa0", max_size=40))
def test_fingerprint_matches_reference_implementation(text):
    assert fingerprint(text.encode()) % 2**64 == reference_fingerprint(text)


def test_bit_counts_do_not_overflow_on_very_long_text():
    assert fingerprint(b"a " * 140_000) == fingerprint(b"a a a a")


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 8, 25])
def test_bit_sliced_counters_match_pairwise_hamming_distances(radius):
    rng = np.random.default_rng(radius)
    fingerprints = np.repeat(rng.integers(-(2**63), 2**63, 20), 100)
    for _ in range(4):
        fingerprints ^= rng.integers(0, 2, 2_000) << rng.integers(0, 64, 2_000)
    starts = rng.integers(0, 900, 2_000)
    ends = rng.integers(700, 2_001, 2_000)
    distances = np.bitwise_count((fingerprints[:, None] ^ fingerprints).view(np.uint64))
    in_range = (starts[:, None] <= np.arange(2_000)) & (
        np.arange(2_000) < ends[:, None]
    )
    actual = np.hstack(list(find_close_pairs(fingerprints, starts, ends, radius)))
    assert np.array_equal(actual, np.nonzero(in_range & (distances <= radius)))


@pytest.mark.parametrize(
    ("n_fingerprints", "n_tables"), [(10, 5), (10**10, 15), (10**13, 35)]
)
@settings(deadline=None)
@given(flipped=st.sets(st.integers(0, 63), max_size=4))
def test_close_fingerprints_share_a_bucket_at_every_corpus_size(
    n_fingerprints, n_tables, flipped
):
    masks = choose_bucket_masks(4, n_fingerprints)
    assert len(masks) == n_tables
    assert any(mask & sum(1 << bit for bit in flipped) == 0 for mask in masks)


def test_chain_and_star_components_resolve_to_smallest_node(spark):
    chain = random.Random(1).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((5_000, leaf) for leaf in range(1_000, 1_500)),
        (7, 7),
    ]
    actual = connected_components(make_df(spark, "a bigint, b bigint", edges))
    expected_star = [(leaf, 1_000) for leaf in (*range(1_001, 1_500), 5_000)]
    assert (
        collect_sorted_rows(actual)
        == [(node, 0) for node in range(1, 300)] + expected_star
    )


def test_large_near_duplicate_group_stays_connected_across_tiles(cramped_spark):
    texts = [
        f"{generate_text(0, 300)} {generate_text(n, 1 + n % 12)}" for n in range(150)
    ]
    texts += [generate_text(1, 40)] * 150 + [generate_text(n, 40) for n in range(150)]
    docs = list(zip(random.Random(2).sample(range(450), 450), texts))
    actual = assign_simhash_groups(
        make_df(cramped_spark, "doc_id bigint, text string", docs), block_rows=8
    )
    assert collect_sorted_rows(actual, "doc_id", "component_id") == [
        row[::2] for row in reference_groups(docs)
    ]


def test_query_matches_brute_force_on_sample_documents(spark, tiny_tables):
    docs = (
        queries.read_table(spark, tiny_tables, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert collect_sorted_rows(
        queries.simhash_duplicates(spark, tiny_tables)
    ) == reference_groups(docs)


def test_keeps_one_unchanged_row_per_edge_case_group(odd_docs):
    docs = with_conflicting_columns(odd_docs, "fingerprint", "text_hash", "group")
    deduped_df = drop_near_duplicates(docs)
    expected = [
        row for row in dict.fromkeys(EDGE_CASE_DOCUMENTS) if row[0] not in (2, 3, 6)
    ]
    assert deduped_df.columns == docs.columns
    assert sorted((row[:4] for row in deduped_df.collect()), key=repr) == sorted(
        expected, key=repr
    )


def test_empty_input_returns_no_rows(no_docs):
    assert drop_near_duplicates(no_docs).collect() == []

"""Tests for length bucketing against exhaustive search, and for lossless batch round trips."""

from collections import Counter, defaultdict
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    DOC_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    generate_text,
    with_conflicting_columns,
)
from tests.shuffles import get_shuffle_columns
from zonewatt.llm import tokens as tokenizing
from zonewatt.llm.packing import fill_batches, optimal_boundaries, plan_batches
from zonewatt.llm.queries import length_bucket_batches
from zonewatt.workspace import materialize

SETTINGS = {"max_length": 256, "n_buckets": 4, "token_budget": 1_024}


def padded_size(histogram, boundaries):
    return sum(
        n * min(b for b in boundaries if b >= length) for length, n in histogram.items()
    )


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 10**9), min_size=1, max_size=9),
    st.integers(1, 5),
)
def test_optimal_boundaries_minimize_padding(histogram, n_buckets):
    boundaries = optimal_boundaries(histogram, n_buckets)
    *shorter_lengths, max_length = sorted(histogram)
    candidates = combinations(shorter_lengths, min(n_buckets - 1, len(shorter_lengths)))
    assert len(boundaries) <= n_buckets
    assert padded_size(histogram, boundaries) == min(
        padded_size(histogram, (*candidate, max_length)) for candidate in candidates
    )


@pytest.fixture(scope="module")
def documents():
    variable_length_docs = [
        (100 + n, generate_text(n, n), "aa", "web") for n in range(80)
    ]
    return (
        EDGE_CASE_DOCUMENTS
        + variable_length_docs
        + [(99, "ka ki to", "aa", "web")] * 45
    )


@pytest.fixture(scope="module")
def plan(spark, documents, tokenizer):
    docs = spark.createDataFrame(documents, DOC_SCHEMA).coalesce(2)
    return materialize(
        plan_batches(
            with_conflicting_columns(docs, "copy", "n_tokens"), tokenizer, **SETTINGS
        )
    )


def test_batches_fit_token_budget_and_only_last_per_bucket_is_partial(plan):
    rows = plan.collect()
    boundaries = optimal_boundaries(Counter(row.n_tokens for row in rows), 4)
    batches = defaultdict(list)
    for row in rows:
        assert row.padded_length == boundaries[row.bucket]
        assert row.padded_length == padded_size({row.n_tokens: 1}, boundaries)
        batches[row.batch_id].append(row)
    assert sorted(batches) == list(range(len(batches)))
    for batch_id, batch in batches.items():
        [length] = {row.padded_length for row in batch}
        is_last = batches.get(batch_id + 1, batch)[
            0
        ].padded_length != length or batch_id == max(batches)
        assert sorted(row.slot for row in batch) == list(range(len(batch)))
        assert len(batch) == 1_024 // length or (
            is_last and len(batch) < 1_024 // length
        )


def test_filled_batches_round_trip_every_document(spark, plan, documents, tokenizer):
    docs = spark.createDataFrame(documents, DOC_SCHEMA).coalesce(2)
    batches = {
        batch.batch_id: batch for batch in fill_batches(plan, docs, tokenizer).collect()
    }
    tokens = defaultdict(list)
    for row in plan.orderBy("piece").collect():
        ids, doc_tokens = (
            batches[row.batch_id].input_ids[row.slot],
            tokens[row.doc_id, row["copy"]],
        )
        assert (len(ids), len(doc_tokens)) == (row.padded_length, row.token_start)
        doc_tokens += ids[: batches[row.batch_id].lengths[row.slot]]
    assert all(
        ids.index(tokenizer.end_of_text) == len(ids) - 1 for ids in tokens.values()
    )
    decoded = Counter(
        (doc_id, tokenizer.decode(ids)) for (doc_id, _), ids in tokens.items()
    )
    assert decoded == Counter((doc_id, text or "") for doc_id, text, *_ in documents)


def test_never_shuffles_text_and_shuffles_tokens_only_twice(
    spark, plan, documents, tokenizer
):
    docs = spark.createDataFrame(documents, DOC_SCHEMA)
    shuffles = get_shuffle_columns(fill_batches(plan, docs, tokenizer))
    assert not any("text" in columns for columns in shuffles)
    assert sum(not columns <= set(plan.columns) for columns in shuffles) == 2


def test_sample_batches_contain_every_token(spark, tiny_tables, tokenizer):
    batches = length_bucket_batches(spark, tiny_tables).collect()
    actual = (
        ids[:length] for b in batches for ids, length in zip(b.input_ids, b.lengths)
    )
    docs = spark.read.parquet(f"{tiny_tables}/documents.parquet").collect()
    encoded = (
        [*tokenizer.encode(doc.text or ""), tokenizer.end_of_text] for doc in docs
    )
    expected = (
        ids[start : start + 4_096]
        for ids in encoded
        for start in range(0, len(ids), 4_096)
    )
    assert sorted(actual) == sorted(expected)


def test_batch_plan_is_independent_of_partitioning(
    cramped_spark, plan, documents, tokenizer
):
    docs = cramped_spark.createDataFrame(documents[::-1], DOC_SCHEMA).coalesce(3)
    assert collect_sorted_rows(
        plan_batches(docs, tokenizer, **SETTINGS)
    ) == collect_sorted_rows(plan)


def test_empty_input_returns_no_batches(no_docs, tokenizer):
    assert (
        fill_batches(plan_batches(no_docs, tokenizer), no_docs, tokenizer).count() == 0
    )


def test_rejects_token_budget_below_max_length(no_docs, tokenizer):
    with pytest.raises(ValueError, match="budget"):
        plan_batches(no_docs, tokenizer, max_length=10, token_budget=9)


def test_chunked_encoding_matches_unchunked_encoding(tokenizer, monkeypatch):
    text = "".join(
        generate_text(n, 3) + ("'s ", ".\n\n ", "   ", " 12 ")[n % 4]
        for n in range(300)
    )
    expected = tokenizer.encode(text)
    monkeypatch.setattr(tokenizing, "_STRETCH_CHARS", 23)
    assert tokenizer.encode(text) == expected

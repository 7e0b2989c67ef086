"""Test block-wise time series operators against Python references across many block boundaries."""

import random
from itertools import pairwise

import pytest
from pyspark.sql.functions import count

from tests.builders import at, make_df
from tests.comparison import collect_sorted_rows
from zonewatt.operators import series


def hour(n):
    return str(at("2025-03-01", n))


@pytest.fixture(autouse=True)
def short_blocks(monkeypatch):
    monkeypatch.setattr(series, "BLOCK_HOURS", 12)


@pytest.fixture
def hours_by_key():
    rng = random.Random(3)
    sizes = {"dense": 350, "patchy": 120, "sparse": 9, "single": 1}
    return {key: sorted(rng.sample(range(400), size)) for key, size in sizes.items()}


@pytest.fixture
def rows(awkward_spark, hours_by_key):
    values = [
        (key, hour(n), n * 37 % 401)
        for key, hours in hours_by_key.items()
        for n in hours
    ]
    return make_df(
        awkward_spark, "key string, timestamp timestamp_ntz, value bigint", values
    )


def test_lookback_spans_multiple_blocks(rows, hours_by_key):
    counts_df = series.with_lookback(
        rows,
        ["key"],
        30,
        lambda window: {"n": count("*").over(window.rangeBetween(-30, -2))},
    )
    assert collect_sorted_rows(counts_df, "key", "timestamp", "n") == sorted(
        (key, hour(n), sum(2 <= n - other <= 30 for other in hours))
        for key, hours in hours_by_key.items()
        for n in hours
    )


def test_finds_gaps_of_any_length(rows, hours_by_key):
    assert collect_sorted_rows(series.find_time_gaps(rows, ["key"])) == sorted(
        (key, hour(start), hour(end))
        for key, hours in hours_by_key.items()
        for start, end in pairwise(hours)
        if end - start > 1
    )


def test_running_max_propagates_across_empty_blocks(rows, hours_by_key):
    assert collect_sorted_rows(
        series.running_max(rows, ["key"], "timestamp", "value")
    ) == sorted(
        (key, hour(n), max(other * 37 % 401 for other in hours if other <= n))
        for key, hours in hours_by_key.items()
        for n in hours
    )


@pytest.mark.parametrize("max_gap", [0, 3])
def test_merges_spans_when_overlapping_nested_or_within_max_gap(awkward_spark, max_gap):
    rng = random.Random(max_gap)
    starts = [rng.randrange(2_400) / 2 for _ in range(200)]
    spans = [(start, start + rng.choice([0, 0, 0, 0, 1, 2.5, 40])) for start in starts]
    merged = []
    for start, end in sorted(spans):
        if merged and start - merged[-1][1] <= max_gap:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end), merged[-1][2] + 2)
        else:
            merged.append((start, end, 2))

    schema = "key string, start timestamp_ntz, end timestamp_ntz, n bigint"
    spans_df = make_df(
        awkward_spark, schema, [("k", hour(a), hour(b), 2) for a, b in spans]
    )
    expected = [("k", hour(start), hour(end), n) for start, end, n in merged]
    assert (
        collect_sorted_rows(series.merge_spans(spans_df, ["key"], max_gap)) == expected
    )

"""Tests for Poisson replication against a reference inverse CDF and the target source weights."""

import math
from collections import Counter
from itertools import accumulate, count

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, lit, spark_partition_id, xxhash64

from tests.comparison import collect_sorted_rows
from tests.llm.corpus import with_conflicting_columns
from zonewatt.llm.mixing import mix_sources, compute_sampling_rates


def poisson_quantile(probability, rate):
    if rate == 0:
        return 0
    pmf = (math.exp(k * math.log(rate) - rate - math.lgamma(k + 1)) for k in count())
    return next(k for k, cdf in enumerate(accumulate(pmf)) if cdf > probability)


def make_skewed_docs(spark):
    source_expr = (
        "CASE WHEN id < 5000 THEN 'web' WHEN id < 5800 THEN 'books' END AS source"
    )
    ids = spark.range(6_000, numPartitions=3)
    return ids.selectExpr("id AS doc_id", "'text' AS text", source_expr)


def test_copy_counts_match_poisson_quantiles_at_low_and_high_rates(spark):
    rates = [0.0, 0.05, 1.0, 7.5, 900.0, 10_000.0]
    docs = spark.range(120).selectExpr(
        "id AS doc_id", "'t' AS text", "id % 6 AS source"
    )
    rates_df = spark.createDataFrame(enumerate(rates), "source bigint, rate double")
    hashes = docs.select("doc_id", xxhash64(lit(3), "doc_id", "text")).collect()
    expected = {
        n: poisson_quantile((h % 2**64 >> 11) / 2**53, rates[n % 6]) for n, h in hashes
    }
    copies = mix_sources(docs, rates_df, seed=3).groupBy("doc_id")
    actual = copies.agg(F.count("*"), count_distinct("copy"), F.max("copy") + 1)
    assert collect_sorted_rows(actual) == [
        (n, k, k, k) for n, k in sorted(expected.items()) if k
    ]


def test_mix_matches_weights_and_order_is_independent_of_partitioning(
    spark, cramped_spark
):
    weights = {"web": 2, "books": 5, None: 3, "absent": 90}

    def collect_mix(docs):
        return mix_sources(
            docs, compute_sampling_rates(docs, weights, epochs=2)
        ).collect()

    rows = collect_mix(make_skewed_docs(spark))
    assert rows == collect_mix(make_skewed_docs(cramped_spark).repartition(5))
    assert len(rows) == pytest.approx(12_000, rel=0.03)
    for subset in (rows, rows[:2_000], rows[-2_000:]):
        shares = {
            source: n / len(subset)
            for source, n in Counter(r.source for r in subset).items()
        }
        assert shares == pytest.approx({"web": 0.2, "books": 0.5, None: 0.3}, abs=0.035)


def test_temperature_flattens_source_distribution(spark):
    assert collect_sorted_rows(
        compute_sampling_rates(make_skewed_docs(spark), temperature=2)
    ) == [
        (None, 800, pytest.approx(1 / 8), pytest.approx(3.75)),
        ("books", 3_200, pytest.approx(2 / 8), pytest.approx(1.875)),
        ("web", 20_000, pytest.approx(5 / 8), pytest.approx(0.75)),
    ]


def test_edge_case_rows_are_replicated_unchanged(odd_docs):
    docs = with_conflicting_columns(odd_docs, "rate", "size", "mass", "copy")
    mixed_df = mix_sources(docs, compute_sampling_rates(docs, temperature=1, epochs=12))
    assert mixed_df.dtypes[-2:] == [("copy", "bigint"), ("shuffle_key", "bigint")]
    assert set(mixed_df.drop("copy", "shuffle_key").collect()) == set(
        docs.drop("copy").collect()
    )


def test_empty_input_returns_no_rows(no_docs):
    assert (
        mix_sources(no_docs, compute_sampling_rates(no_docs, {"web": 1})).count() == 0
    )


@pytest.mark.parametrize("weights", [{"absent": 1}, {"web": -1}, {"web": math.nan}])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="weight"):
        compute_sampling_rates(make_skewed_docs(spark), weights)


def test_sort_spreads_skewed_keys_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rates_df = session.createDataFrame([("web", 2.0)], "source string, rate double")
    ids = session.range(4_000, numPartitions=16)
    docs = ids.selectExpr("id div 4000 AS doc_id", "'same' AS text", "'web' AS source")
    mixed_df = mix_sources(docs, rates_df)
    rows = mixed_df.select("shuffle_key", spark_partition_id().alias("task")).collect()
    keys = [row.shuffle_key for row in rows]
    assert keys == sorted(keys) and len(keys) == 4_000 * len(set(keys)) > 0
    assert len({row.task for row in rows if row.shuffle_key == keys[0]}) > 1

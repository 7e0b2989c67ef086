"""Test global row numbers, quantiles and the salted join against plain Python implementations."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, spark_partition_id

from tests.builders import make_df
from tests.comparison import collect_sorted_rows
from zonewatt.operators.joins import join_lookup
from zonewatt.operators.ranking import Quantile, exact_quantiles, with_global_row_number


def test_global_row_numbers_are_consecutive_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    names = ["", "Z", "a", "É", "\uffff", "😀", *map(str, range(500))]
    numbered_df = with_global_row_number(
        make_df(session, "name string", [(n,) for n in names]), ["name"]
    )
    assert numbered_df.rdd.getNumPartitions() > 1
    assert collect_sorted_rows(numbered_df) == list(enumerate(sorted(names), 1))
    assert collect_sorted_rows(numbered_df.filter(col("name") == "😀")) == [
        (len(names), "😀")
    ]


def test_global_row_number_handles_empty_input(spark):
    assert with_global_row_number(make_df(spark, "name string", []), ["name"]).isEmpty()


@pytest.mark.parametrize("max_sorted", [50, 20_000, 1_000_000])
def test_quantiles_are_exact_for_skewed_groups(spark, max_sorted):
    rng = random.Random(1)
    groups = {
        "hot": [rng.lognormvariate(0, 3) for _ in range(60_000)],
        "ties": [float(rng.randrange(3)) for _ in range(1_000)],
        "even": [4.0, 1.0, 3.0, 2.0],
        "one": [-7.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    quantiles = {"low": Quantile(10), "mid": Quantile(50), "up": Quantile(50, True)}
    quantiles |= {"min": Quantile(0), "max": Quantile(100)}
    df = make_df(spark, "key string, value double", rows)
    result_df = exact_quantiles(df, ["key"], "value", quantiles, max_sorted)

    def compute_expected(values):
        n, sorted_values = len(values), sorted(values)
        indexes = (math.ceil(n / 10) - 1, math.ceil(n / 2) - 1, n // 2, 0, -1)
        return n, *(sorted_values[index] for index in indexes)

    assert collect_sorted_rows(result_df) == sorted(
        (key, *compute_expected(values)) for key, values in groups.items()
    )


@pytest.mark.parametrize(("threshold", "is_broadcast"), [("10MB", True), ("1k", False)])
def test_lookup_returns_same_rows_for_broadcast_and_shuffle_joins(
    spark, threshold, is_broadcast
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    fact_rows = [(n % 3 or None, n) for n in range(300)]
    lookup_rows = [
        (1, "x" * 600),
        (1, "y" * 600),
        (2, "z"),
        (9, "unmatched"),
        (None, "null"),
    ]
    lookup_df = make_df(session, "key int, name string", lookup_rows)
    joined_df = join_lookup(
        make_df(session, "key int, n int", fact_rows), lookup_df, ["key"]
    )
    assert (
        "strategy=broadcast" in str(joined_df._jdf.queryExecution().analyzed())
    ) == is_broadcast
    assert collect_sorted_rows(joined_df) == sorted(
        (key, n, name)
        for key, n in fact_rows
        for lookup_key, name in lookup_rows
        if key and key == lookup_key
    )


@pytest.mark.parametrize("threshold", ["10MB", "-1"])
def test_join_salts_only_skewed_keys_without_replicating_lookup_rows(spark, threshold):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    zones = [(0, f"shared{n}") for n in range(2_800)] + [
        (n, f"own{n}") for n in range(1, 50)
    ]
    observations = [(point, hour) for point in (*range(52), None) for hour in range(3)]
    facts_df = make_df(session, "point int, hour int", observations).coalesce(1)
    joined_df = join_lookup(
        facts_df, make_df(session, "point int, zone string", zones), ["point"], "left"
    )

    actual = joined_df.withColumn("task", spark_partition_id()).collect()
    expected = [
        (point, hour, zone)
        for point, hour in observations
        for zone in [zone for zone_point, zone in zones if zone_point == point]
        or [None]
    ]
    assert Counter(row[:3] for row in actual) == Counter(expected)
    rows_per_task = Counter(row.task for row in actual if row.point == 0)
    assert (
        len(rows_per_task) >= 6
        and max(rows_per_task.values()) < rows_per_task.total() / 3
    )
    plan = str(joined_df._jdf.queryExecution().sparkPlan())
    [generate_node] = [line for line in plan.splitlines() if "Generate" in line]
    assert "hour" in generate_node and "zone" not in generate_node

"""Test the physical plan properties that determine whether queries scale to large datasets."""

import re

import pytest

from zonewatt.operators.baseline import Baseline
from zonewatt.operators.load import clean_load, valid_lines
from zonewatt.operators.load_audit import dropped_lines
from zonewatt.plans.catalog import discover_queries
from zonewatt.plans.tables import REFRESH_MONTH, Tables

QUERIES = discover_queries()


@pytest.fixture
def plan_of(spark, tiny_tables, capsys):
    """Provide a helper that runs a query and returns its final AQE plan without reused exchanges."""
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")

    def get_final_plan(query):
        df = query(session, tiny_tables)
        df.collect()
        df.explain()
        plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
        return re.sub("ReusedExchange.*", "", plan)

    return get_final_plan


@pytest.mark.parametrize(
    ("name", "max_shuffles"),
    [
        ("weekly_profile", 2),
        ("daily_zone_load", 2),
        ("load_utc_series", 1),
        ("energy_year_over_year", 3),
        ("coincident_peaks", 4),
        ("load_gaps", 3),
        ("choose_history_length", 3),
        ("approx_monthly_coverage", 2),
    ],
)
def test_load_is_scanned_and_parsed_once_in_the_jvm(plan_of, name, max_shuffles):
    plan = plan_of(QUERIES[name])
    [scan] = re.findall(r"FileScan parquet (\S+).*load_readings", plan)
    assert "note" not in scan and "received_at" not in scan
    assert plan.count("make_timestamp") == 1
    assert plan.count("Exchange hashpartitioning") <= max_shuffles
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)


def test_deduplication_uses_partial_aggregation_before_shuffle(plan_of):
    assert re.search("(?s)Exchange.*partial_min", plan_of(QUERIES["dedup_first_wins"]))


@pytest.mark.parametrize("name", ["largest_load_ramps", "load_utc_series"])
def test_rankings_apply_window_group_limit_before_shuffle(plan_of, name):
    assert re.search("WindowGroupLimit.*Partial", plan_of(QUERIES[name]))


def test_fetch_pushes_down_date_filters(plan_of):
    plan = plan_of(lambda *args: Tables(*args).provider().fetch(REFRESH_MONTH))
    assert (
        "GreaterThanOrEqual(time,2025-11-01T00:00), LessThan(time,2025-12-01T00:00)"
        in plan
    )
    assert "snow" not in plan


def test_unused_weather_columns_are_pruned(plan_of):
    assert "dwpt" not in plan_of(QUERIES["daily_degree_days"])


@pytest.mark.parametrize(
    "operator",
    [
        dropped_lines,
        lambda raw_df: Baseline.fit(clean_load(raw_df)).predict(valid_lines(raw_df)),
    ],
    ids=["quarantine", "forecast lookup"],
)
def test_skewed_zone_hour_key_is_split_across_tasks(plan_of, operator):
    def build_skewed_query(session, _):
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
        session.conf.set(
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
        )
        session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
        raw_df = session.range(30_000, numPartitions=8).selectExpr(
            "'a.csv' AS file_path",
            "id AS line_no",
            "'2025-11-03 00:00:00' AS datetime_beginning_ept",
            "if(id < 100, string(id), 'HOT') AS load_area",
            "string(id) AS mw",
        )
        return operator(raw_df)

    assert "skew=true" in plan_of(build_skewed_query)

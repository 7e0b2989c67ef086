"""Test that hourly load and weather data are packed into daily rows for shuffles."""

import math

import pytest

from tests.builders import LOAD_SCHEMA, at, make_df, make_raw_load_df
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.shuffles import get_shuffle_columns, count_shuffled_rows
from zonewatt.operators.baseline import Baseline
from zonewatt.operators.load import deduplicate_keep_first, valid_lines
from zonewatt.operators.load_weather import with_weather
from zonewatt.plans import learning
from zonewatt.sources.zone_buckets import ZoneBuckets

OBSERVATION_SCHEMA = (
    "lat double, lon double, time timestamp_ntz, issued_at timestamp_ntz, temp double"
)
POINT_SCHEMA = "zone string, lat double, lon double"
# Sixty days of hourly timestamps, ending the day before the named queries' forecast date.
TIMES = [at("2025-09-13", n) for n in range(60 * 24)]


@pytest.fixture(scope="module")
def one_zone(spark, tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("one_zone")
    lines = [(str(time), "A", str(100 + n % 101)) for n, time in enumerate(TIMES)]
    observations = [(1, 2, time, time, n % 30) for n, time in enumerate(TIMES)]
    tables = {
        "load_readings": make_raw_load_df(spark, "a.csv", *lines),
        "weather_observations": make_df(spark, OBSERVATION_SCHEMA, observations),
        "zone_coords": make_df(spark, "zone string, coords string", [("A", "[1, 2]")]),
    }
    for name, df in tables.items():
        df.coalesce(1).write.parquet(f"{tables_dir}/{name}.parquet")
    return str(tables_dir)


@pytest.fixture
def baseline_shuffles(monkeypatch):
    """Record the number of rows shuffled to validate each baseline's cells."""
    counts, from_cells = [], Baseline.from_cells

    def from_cells_spy(cells, *args):
        counts.append(
            count_shuffled_rows(cells.sparkSession, lambda: from_cells(cells, *args))
        )
        return from_cells(cells, *args)

    monkeypatch.setattr(Baseline, "from_cells", from_cells_spy)
    return counts


def test_high_load_prediction_does_not_shuffle_hourly_rows(awkward_spark, one_zone):
    def predict():
        assert (
            len(learning.predict_high_load_days(awkward_spark, one_zone).collect())
            == 11
        )

    assert 0 < count_shuffled_rows(awkward_spark, predict) < len(TIMES)


def test_model_comparison_does_not_shuffle_baseline_cells(
    awkward_spark, one_zone, baseline_shuffles
):
    comparison_df = learning.compare_forecast_models(awkward_spark, one_zone)
    assert baseline_shuffles == [24, 24]
    assert not any(
        "_weekdays" in columns for columns in get_shuffle_columns(comparison_df)
    )
    assert collect_sorted_rows(comparison_df, "zone", "n_readings") == [("A", 11 * 24)]


def test_learned_forecast_joins_baseline_without_shuffling_it(
    awkward_spark, one_zone, baseline_shuffles
):
    forecast = learning.learned_load_forecast(awkward_spark, one_zone)
    assert baseline_shuffles == [24]
    assert not any("_weekdays" in columns for columns in get_shuffle_columns(forecast))
    assert len(forecast.dropna().collect()) == 11 * 24


def test_forecast_explanation_does_not_shuffle_hourly_rows(awkward_spark, one_zone):
    def explain():
        assert (
            len(learning.explain_load_forecast(awkward_spark, one_zone).collect())
            == 11 * 24
        )

    assert 0 < count_shuffled_rows(awkward_spark, explain) < len(TIMES) / 4


def test_single_day_forecast_shuffles_recent_hours_once(awkward_spark, one_zone):
    def forecast():
        assert (
            len(learning.forecast_day_with_weather(awkward_spark, one_zone).collect())
            == 24
        )

    history_rows = 4 * len(TIMES) // 24
    recent_hours = 9 * 24
    assert (
        0
        < count_shuffled_rows(awkward_spark, forecast)
        < history_rows + 2 * recent_hours
    )


def test_weather_join_does_not_shuffle_days_without_readings(awkward_spark):
    zone_names = "ABCDEFGHIJ"
    boundary_times = (TIMES[0], TIMES[-24])
    load = make_df(
        awkward_spark,
        LOAD_SCHEMA,
        [(z, time, 1) for z in zone_names for time in boundary_times],
    )
    zones = make_df(awkward_spark, POINT_SCHEMA, [(z, 1, 2) for z in zone_names])
    observations = make_df(
        awkward_spark, OBSERVATION_SCHEMA, [(1, 2, time, time, 5) for time in TIMES]
    )
    bucketed_df = ZoneBuckets.of(load).rows

    def join():
        joined_df = with_weather(bucketed_df, observations, zones, by_zone=True)
        assert collect_sorted_rows(joined_df, "temp") == [(5,)] * 20

    assert 0 < count_shuffled_rows(awkward_spark, join) < 200


def test_deduplication_by_zone_matches_default(awkward_spark):
    times = ("2025-03-09 02:00:00", "2025-03-09 02:30:00", "2025-11-02 01:00:00")
    times += ("2025-11-02 23:59:59", "2025-11-03 00:00:00", "1969-12-31 23:00:00")
    resent_df = make_raw_load_df(
        awkward_spark, "b.csv", *((t, z, "1") for t in times for z in "AB")
    )
    original_df = make_raw_load_df(
        awkward_spark, "a.csv", *((t, "A", mw) for mw in "x30" for t in times)
    )
    lines = valid_lines(resent_df.union(original_df).union(original_df))
    deduplicated_df = deduplicate_keep_first(lines, by_zone=True)
    assert_same_rows(deduplicated_df, deduplicate_keep_first(lines))
    assert (
        collect_sorted_rows(deduplicated_df, "zone", "load_mw")
        == [("A", 3)] * 6 + [("B", 1)] * 6
    )


def test_readings_are_deduplicated_before_shuffle(awkward_spark):
    lines = valid_lines(
        make_raw_load_df(awkward_spark, "a.csv", *[(str(TIMES[0]), "A", "1")] * 2_000)
    )
    assert (
        count_shuffled_rows(
            awkward_spark,
            deduplicate_keep_first(lines.coalesce(2), by_zone=True).collect,
        )
        <= 3
    )


def test_weather_join_by_zone_takes_all_columns_from_latest_version(awkward_spark):
    versions = [
        (5, 6, 1, 50),
        (5, 7, None, 60),
        (6, 7, 2, 50),
        (6, 8, 99, math.nan),
        (7, None, 3, 50),
        (7.5, 8, 4, 50),
        (24, None, 5, 50),
        (24, 25, 6, 70),
        (24, 25, 6, 70),
    ]
    day = "2025-11-03"
    rows = [
        (1, 2, at(day, n), issued and at(day, issued), *rest)
        for n, issued, *rest in versions
    ]
    observations = make_df(
        awkward_spark, f"{OBSERVATION_SCHEMA}, rhum double", [*rows, (1, 2, None, day)]
    )
    readings = [("A", at(day, n), 1) for n in (0, 1, 2, 2.5, 19, 19.5)]
    load = make_df(
        awkward_spark, LOAD_SCHEMA, [*readings, ("A", None, 1), (None, day, 1)]
    )
    zones = make_df(awkward_spark, POINT_SCHEMA, [("A", 1, 2)])
    joined_df = with_weather(load, observations, zones, by_zone=True)
    assert_same_rows(joined_df, with_weather(load, observations, zones))
    assert collect_sorted_rows(joined_df, "temp", "rhum") == [(None, None)] * 5 + [
        (None, 60),
        (6, 70),
        (6, 70),
    ]

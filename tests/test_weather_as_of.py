"""Tests for the as-of join of each load reading to the weather known a day earlier."""

from tests.builders import LOAD_SCHEMA, at, make_df, zone_map
from tests.comparison import collect_sorted_rows
from tests.shuffles import count_shuffled_rows
from zonewatt.operators.load_weather import with_weather_as_of

OBSERVATION_SCHEMA = (
    "lat double, lon double, time timestamp_ntz, issued_at timestamp_ntz, temp double"
)


def test_readings_and_observations_are_shuffled_once(spark):
    times = [at("2025-01-01", n) for n in range(1_000)]
    load_df = make_df(
        spark, LOAD_SCHEMA, [("A", time, n) for n, time in enumerate(times)]
    )
    observations_df = make_df(
        spark, OBSERVATION_SCHEMA, [(1, 1, t, t, n) for n, t in enumerate(times)]
    )

    def run_as_of_join():
        joined_df = with_weather_as_of(
            load_df, observations_df, zone_map(spark, A="[1, 1]")
        )
        expected = {n: n - 19 if n >= 19 else None for n in range(1_000)}
        assert dict(joined_df.select("load_mw", "temp").collect()) == expected

    assert count_shuffled_rows(spark, run_as_of_join) < 2.2 * len(times)


def test_all_zones_sharing_coordinates_get_point_in_time_weather(awkward_spark):
    zone_names = [f"Z{n:03}" for n in range(250)]
    load_df = make_df(
        awkward_spark, LOAD_SCHEMA, [(name, "2025-11-03", 1) for name in zone_names]
    )
    versions = [
        (1, 1, "2024-01-01", "2024-01-01", 5),
        (1, 1, "2024-01-01", "2025-11-03", 9),
    ]
    zones = zone_map(awkward_spark, **dict.fromkeys(zone_names, "[1, 1]"))
    joined_df = with_weather_as_of(
        load_df, make_df(awkward_spark, OBSERVATION_SCHEMA, versions), zones
    )
    assert collect_sorted_rows(joined_df, "zone", "temp") == [
        (name, 5) for name in zone_names
    ]

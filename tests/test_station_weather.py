"""Tests for imputing weather at multiple points from the same stations."""

from tests.builders import make_df, zone_map
from tests.comparison import collect_sorted_rows
from tests.shuffles import get_shuffle_columns
from zonewatt.operators.proximity import impute_weather_from_stations

SCHEMA = (
    "lat double, lon double, time timestamp_ntz, issued_at timestamp_ntz, temp double"
)


def test_station_observations_fan_out_to_points_after_shuffle(spark):
    observations = [
        (40.0, -80.0, "2025-11-01", "2025-11-03", 1.0),
        (40.1, -80.0, "2025-11-01", "2025-11-03", 2.0),
        (40.0, -80.0, "2025-11-02", "2025-11-03", None),
        (40.1, -80.0, "2025-11-02", "2025-11-03", 3.0),
    ]
    zones = zone_map(spark, A="[40.01, -80]", B="[40.09, -80]")
    weather_df = impute_weather_from_stations(
        zones, make_df(spark, SCHEMA, observations)
    )
    [shuffle_columns] = [
        columns for columns in get_shuffle_columns(weather_df) if "time" in columns
    ]
    assert "point_lat" in shuffle_columns and "lat" not in shuffle_columns
    assert collect_sorted_rows(weather_df, "zone", "temp") == [
        ("A", 1.0),
        ("A", 3.0),
        ("B", 2.0),
        ("B", 3.0),
    ]

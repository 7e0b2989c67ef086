"""Test feature engineering for the weather-aware load model."""

import pytest

from tests.builders import LOAD_SCHEMA, make_df
from tests.shuffles import get_shuffle_columns
from zonewatt.learning.load_model import ZoneProfiles

ZONE_SCHEMA = (
    "zone string, n_training bigint, zone_mw double, scale double, heat_slope double, "
    "cool_slope double"
)
SLOT_SCHEMA = (
    "zone string, day_type int, hour int, mean_load_mw double, mean_heating double, "
    "mean_cooling double"
)


def test_readings_are_shuffled_once_without_feature_columns(awkward_spark):
    profiles = ZoneProfiles(
        make_df(awkward_spark, ZONE_SCHEMA, [("A", 400, 90.0, 100.0, 2.0, 3.0)]),
        make_df(awkward_spark, SLOT_SCHEMA, [("A", 0, 5, 100.0, 3.0, 0.0)]),
    )
    readings = [
        ("A", "2025-11-03 05:00", 120.0, 10.0),
        ("A", "2025-11-04 07:00", 90.0, None),
        ("UNKNOWN", "2025-11-03 05:00", 1.0, 1.0),
    ]
    features_df = profiles.features(
        make_df(awkward_spark, f"{LOAD_SCHEMA}, temp double", readings)
    )
    load_shuffles = [
        columns for columns in get_shuffle_columns(features_df) if "load_mw" in columns
    ]
    assert load_shuffles == [{"zone", "timestamp", "load_mw", "temp", "_block"}]
    monday, tuesday = sorted(features_df.collect(), key=lambda row: row.timestamp)
    assert (monday.usual_mw, monday.own_weather, monday.departure) == pytest.approx(
        (100, 0.1, 0.1)
    )
    assert (tuesday.usual_mw, tuesday.departure, tuesday.recent_day) == pytest.approx(
        (90, 0, 0.1)
    )

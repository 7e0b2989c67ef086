"""Test deduplication of repeated and revised weather observations."""

from tests.builders import make_df
from tests.comparison import collect_sorted_rows
from tests.shuffles import get_shuffle_columns
from zonewatt.operators.weather import get_latest_observations

SCHEMA = "lat double, lon double, time timestamp_ntz, issued_at timestamp_ntz, temp double, rhum double"


def test_latest_observations_shuffle_issued_at_only_once(spark):
    original = (40.0, -80.0, "2025-11-01", "2025-11-02", 1.0, 50.0)
    revised = (40.0, -80.0, "2025-11-01", "2025-11-03", 2.0, None)
    observations = make_df(spark, SCHEMA, [revised, original, revised])
    latest_df = get_latest_observations(observations)
    assert get_shuffle_columns(latest_df) == [set(observations.columns)]
    assert collect_sorted_rows(latest_df, "temp", "rhum") == [(2.0, None)]

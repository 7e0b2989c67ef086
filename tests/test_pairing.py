"""Test the shuffle volume of a micro-batch in the streaming load-weather join."""

from tests.builders import at, make_df, make_raw_load_df, zone_map
from tests.shuffles import count_shuffled_rows
from zonewatt.streaming.pairing import LoadWeatherJoin
from zonewatt.workspace import materialize

OBSERVATION_SCHEMA = (
    "lat double, lon double, time timestamp_ntz, issued_at timestamp_ntz, temp double"
)


def test_load_for_new_days_is_not_shuffled_until_weather_arrives(
    awkward_spark, tmp_path
):
    times = [at("2025-01-01", n) for n in range(1_000)]
    raw_df = make_raw_load_df(
        awkward_spark, "a.csv", *((str(time), "A", "1", time) for time in times)
    )
    observations = [
        (1, 1, time, time, 3) for time in ("2025-01-02 05:00", "2025-01-02 05:30")
    ]
    job = LoadWeatherJoin(
        awkward_spark, str(tmp_path), zone_map(awkward_spark, A="[1, 1]")
    )
    batch_df = materialize(
        job.prepare(raw_df, make_df(awkward_spark, OBSERVATION_SCHEMA, observations))
    )
    assert count_shuffled_rows(awkward_spark, lambda: job.process(batch_df, 0)) < len(
        times
    )
    assert [(row.timestamp, row.temp) for row in job.result().collect()] == [
        (times[24], 3)
    ]

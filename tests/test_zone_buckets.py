"""Tests for bucketing load by zone and scaling partition counts with table size."""

import pytest

from tests.builders import LOAD_SCHEMA, at, make_df, make_raw_load_df
from tests.comparison import assert_same_rows
from tests.shuffles import count_shuffled_rows
from zonewatt.learning.load_model import LoadModel, fit_error_bands
from zonewatt.operators.load_weather import with_weather
from zonewatt.plans.tables import Tables
from zonewatt.session import TASK_BYTES, get_setting_bytes, get_shuffle_partitions
from zonewatt.sources.zone_buckets import ZoneBuckets

OBSERVATION_SCHEMA = (
    "lat double, lon double, time timestamp_ntz, issued_at timestamp_ntz, temp double"
)


def test_fits_model_and_error_bands_without_shuffling_readings(awkward_spark, tmp_path):
    readings = [
        (z, at("2025-01-01", n), 100 + n % 7, n % 30)
        for z in "AB"
        for n in range(2_000)
    ]
    bucketed_df = ZoneBuckets.of(
        make_df(awkward_spark, f"{LOAD_SCHEMA}, temp double", readings)
    ).rows

    def fit():
        fit_error_bands(
            LoadModel.fit(bucketed_df, str(tmp_path)).predict(bucketed_df),
            str(tmp_path),
        )

    assert 0 < count_shuffled_rows(awkward_spark, fit) < len(readings) / 4
    assert not awkward_spark.catalog.listTables()


@pytest.mark.parametrize("max_zone_rows", [2, 3])
def test_weather_join_by_zone_matches_default_join(awkward_spark, max_zone_rows):
    times = ("2025-03-09 02:30", "2025-03-09 03:00", "2025-03-09 23:00")
    load = make_df(
        awkward_spark, LOAD_SCHEMA, [(z, time, 1) for z in "ABCD" for time in times]
    )
    points = [
        ("A", 1, 1),
        ("B", 1, 1),
        ("B", 1, 1),
        ("B", 2, 2),
        ("C", 3, 3),
        ("E", 1, 1),
    ]
    zones = make_df(awkward_spark, "zone string, lat double, lon double", points)
    hourly = [
        (p, p, at("2025-03-09", n), "2025-03-10", p * n)
        for p in (1, 2)
        for n in range(20)
    ]
    observations = make_df(awkward_spark, OBSERVATION_SCHEMA, hourly)
    buckets = ZoneBuckets.of(load, max_zone_rows)
    assert buckets.is_bucketed == (max_zone_rows == len(times))
    joined_df = buckets.store(
        with_weather(buckets.rows, observations, zones, by_zone=True)
    )
    assert_same_rows(joined_df, with_weather(load, observations, zones))


def test_large_tables_use_more_partitions_in_isolated_session(
    awkward_spark, tmp_path, monkeypatch
):
    raw_df = make_raw_load_df(awkward_spark, "a.csv", ("2025-11-03 00:00:00", "A", "1"))
    raw_df.write.parquet(f"{tmp_path}/load_readings.parquet")
    monkeypatch.setattr(
        "zonewatt.filesystem.SharedPath.size", lambda _: 50 * TASK_BYTES
    )
    original_conf = awkward_spark.conf.getAll
    load = Tables(awkward_spark, str(tmp_path)).clean_load()
    assert load.count() == 1 and get_shuffle_partitions(load.sparkSession) == 50
    assert (
        get_setting_bytes(load.sparkSession, "spark.sql.files.maxPartitionBytes")
        == TASK_BYTES
    )
    assert load.sparkSession.conf.get("spark.sql.session.timeZone") == "America/Detroit"
    assert awkward_spark.conf.getAll == original_conf

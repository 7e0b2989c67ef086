"""Tests for streaming jobs with out-of-order input and micro-batch retries."""

import pytest
from pyspark.errors import StreamingQueryException

from tests.comparison import assert_same_table, run_sql
from zonewatt import schemas
from zonewatt.operators.baseline import Baseline
from zonewatt.plans import forecasting, ingest, periods, streams
from zonewatt.plans.tables import Tables
from zonewatt.streaming.base import read_feed
from zonewatt.streaming.forecasts import ForecastService
from zonewatt.streaming.load import (
    DailyLoad,
    LoadIngest,
    ModelUpdater,
    ReportingSessions,
)
from zonewatt.streaming.pairing import LoadWeatherJoin
from zonewatt.streaming.replay import RecordedFeed, replay
from zonewatt.streaming.weather import LatestWeather, PeriodRouter, WeatherWindows


@pytest.fixture
def tables(spark, odd_tables):
    return Tables(spark, odd_tables)


def split_feed(df, schema):
    """Split a feed into two batches regardless of event time."""
    return schema, RecordedFeed(df, schema).deliveries(2)


@pytest.fixture
def load(tables):
    return split_feed(tables.raw_load(), schemas.RAW_LOAD_SCHEMA)


@pytest.fixture
def weather(tables):
    return split_feed(tables.observations(), schemas.OBSERVATION_SCHEMA)


def run_with_crash_and_restart(job, *feeds):
    """Run two micro-batches, fail the second after all its writes, then restart to retry it."""
    feeds_by_dir = {f"{job.folder}/feed_{n}": feed for n, feed in enumerate(feeds)}

    def write_input_batch(batch_index):
        for input_dir, (_, batches) in feeds_by_dir.items():
            batches[batch_index].write.mode("append").parquet(input_dir)

    def run_job():
        sources = (
            read_feed(job.spark, input_dir, schema)
            for input_dir, (schema, _) in feeds_by_dir.items()
        )
        job.start(*sources).awaitTermination()

    def process_and_crash(batch_df, batch_id):
        type(job).process(job, batch_df, batch_id)
        raise RuntimeError("stopped by the test")

    write_input_batch(0)
    run_job()
    write_input_batch(1)
    job.process = process_and_crash
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        run_job()
    del job.process
    run_job()
    return job


def assert_matches_sql(df, query, tables):
    assert_same_table(df.toArrow(), run_sql(query, tables.data_dir))


def test_ingest_quarantines_each_invalid_line_once(spark, tables, load, tmp_path):
    job = run_with_crash_and_restart(LoadIngest(spark, str(tmp_path)), load)
    assert_matches_sql(job.result(), streams.STREAM_INGEST_LOAD_SQL, tables)
    invalid_lines_sql = (
        f"FROM ({ingest.QUARANTINE_LOAD_LINES_SQL}) WHERE reason <> 'duplicate'"
    )
    assert_matches_sql(job.invalid.read(), invalid_lines_sql, tables)


def test_model_update_counts_each_reading_once(spark, tables, load, tmp_path):
    job = run_with_crash_and_restart(ModelUpdater(spark, str(tmp_path)), load)
    assert_matches_sql(job.result(), streams.STREAM_MODEL_UPDATE_SQL, tables)


def test_daily_load_computes_totals_and_tracks_late_records(
    spark, tables, load, tmp_path
):
    job = run_with_crash_and_restart(DailyLoad(spark, str(tmp_path)), load)
    assert_matches_sql(job.result(), streams.STREAM_DAILY_LOAD_SQL, tables)
    assert (
        job.late.read().count() == job.result().groupBy().sum("n_late").first()[0] > 0
    )


def test_late_records_are_merged_into_sessions(spark, tables, load, tmp_path):
    job = run_with_crash_and_restart(ReportingSessions(spark, str(tmp_path)), load)
    assert_matches_sql(job.result(), streams.STREAM_REPORTING_SESSIONS_SQL, tables)


def test_older_observations_do_not_overwrite_latest_weather(
    spark, tables, weather, tmp_path
):
    job = run_with_crash_and_restart(
        LatestWeather(spark, str(tmp_path), tables.zones()), weather
    )
    assert_matches_sql(job.result(), streams.STREAM_LATEST_WEATHER_SQL, tables)


def test_revisions_update_windows_across_month_boundaries(
    spark, tables, weather, tmp_path
):
    job = run_with_crash_and_restart(WeatherWindows(spark, str(tmp_path)), weather)
    assert_matches_sql(job.result(), streams.STREAM_WEATHER_WINDOWS_SQL, tables)


def test_load_weather_join_is_independent_of_arrival_order(
    spark, tables, load, weather, tmp_path
):
    job = run_with_crash_and_restart(
        LoadWeatherJoin(spark, str(tmp_path), tables.zones()), load, weather
    )
    assert_matches_sql(job.result(), streams.STREAM_LOAD_WEATHER_SQL, tables)


def test_retried_requests_are_deduplicated_across_batches(spark, tables, tmp_path):
    requests = tables.read("forecast_requests")
    feed = (
        schemas.FORECAST_REQUEST_SCHEMA,
        [requests.filter("request_id IN (0, 3, 5)"), requests],
    )
    job = ForecastService(spark, str(tmp_path), Baseline.fit(tables.clean_load()))
    run_with_crash_and_restart(job, feed)
    assert_matches_sql(job.result(), streams.STREAM_FORECAST_REQUESTS_SQL, tables)
    assert_matches_sql(
        job.answers.read(), forecasting.FORECAST_REQUESTED_ZONES_SQL, tables
    )


def test_streaming_period_routing_matches_batch_split(spark, tables, tmp_path):
    feed = RecordedFeed(tables.read("weather_archive"), schemas.ARCHIVE_SCHEMA)
    routed_df = replay(PeriodRouter(spark, str(tmp_path)), feed, n_batches=2)
    assert_matches_sql(routed_df, periods.SPLIT_WEATHER_BY_PERIOD_SQL, tables)

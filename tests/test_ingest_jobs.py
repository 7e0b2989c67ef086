"""Test persisted load tables under repeated, overlapping and interrupted updates."""

import logging
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error

from tests.builders import LOAD_SCHEMA, at, make_df, make_raw_load_df
from tests.comparison import read_csv_output, collect_sorted_rows
from tests.failures import stopping_at
from zonewatt.errors import MissingColumnError, NoDataError
from zonewatt.jobs import train
from zonewatt.jobs.ingest import CorrectedLoadTable, LoadTable, export_load, quarantine
from zonewatt.jobs.train import IncrementalModel, load_model
from zonewatt.operators.load import (
    clean_load,
    collect_date_range,
    compute_date_span,
    valid_lines,
)
from zonewatt.sources.versioned_tables import VersionedTable
from zonewatt.streaming.load import DailyLoad, ModelUpdater

MONDAYS = ["2025-10-20 00:00:00", "2025-10-27 00:00:00", "2025-11-03 00:00:00"]


@pytest.fixture
def history(spark):
    lines = [
        (MONDAYS[0], "A", "10", "2025-10-28"),
        (MONDAYS[1], "A", "20", "2025-10-28"),
    ]
    return make_raw_load_df(spark, "b.csv", *lines)


@pytest.fixture
def increment(spark):
    backfill_df = make_raw_load_df(
        spark, "a.csv", (MONDAYS[0], "a", "40", "2025-11-04")
    )
    lines = [
        (MONDAYS[1], "A", "99", "2025-11-04"),
        (MONDAYS[2], "A", "30", "2025-11-04"),
    ]
    return valid_lines(backfill_df.union(make_raw_load_df(spark, "c.csv", *lines)))


def test_required_column_check_is_case_insensitive(history):
    assert clean_load(history.withColumnRenamed("mw", "MW")).count() == 2
    with pytest.raises(MissingColumnError, match="load_area"):
        clean_load(history.drop("load_area"))


def test_date_span_requires_only_a_valid_timestamp(spark):
    span_df = compute_date_span(
        make_raw_load_df(spark, "a.csv", (MONDAYS[0], None, "x"), ("junk", "A", "1"))
    )
    assert str(collect_date_range(span_df)) == "2025-10-20 to 2025-10-20"
    with pytest.raises(NoDataError):
        collect_date_range(
            compute_date_span(make_raw_load_df(spark, "a.csv", ("junk", "A", "1")))
        )


def test_merge_is_idempotent_after_interruption(spark, tmp_path, history, increment):
    table = LoadTable(spark, f"{tmp_path}/load")
    table.ingest(history)
    with stopping_at(VersionedTable, "upsert"):
        table.merge(increment)
    assert {MONDAYS[0], MONDAYS[1]} <= {
        time for (time,) in collect_sorted_rows(table.read(), "timestamp")
    }
    for _ in range(2):
        table.merge(increment)
        assert collect_sorted_rows(table.read(), "timestamp", "load_mw", "change") == [
            (MONDAYS[0], 40, "replaced"),
            (MONDAYS[1], 20, "kept"),
            (MONDAYS[2], 30, "inserted"),
        ]


def test_corrections_count_each_line_once_across_batches(
    spark, tmp_path, history, increment
):
    table = CorrectedLoadTable(spark, str(tmp_path))
    table.upsert(increment)
    with stopping_at(table.corrected, "upsert"):
        table.upsert(valid_lines(history))
    table.upsert(valid_lines(history).union(increment))
    assert collect_sorted_rows(
        table.read(), "timestamp", "load_mw", "n_lines", "corrected"
    ) == [
        (MONDAYS[0], 40, 2, False),
        (MONDAYS[1], 99, 2, True),
        (MONDAYS[2], 30, 1, False),
    ]


@pytest.mark.parametrize(
    "step",
    [(VersionedTable, "upsert"), (IncrementalModel, "_publish")],
    ids=["storing readings", "publishing the model"],
)
def test_interrupted_model_update_applies_exactly_once_on_retry(
    spark, tmp_path, history, increment, step
):
    model = IncrementalModel(spark, str(tmp_path))
    model.rebuild(valid_lines(history))
    with stopping_at(*step):
        model.update(increment)
    assert collect_sorted_rows(load_model(spark, model.model_path).cells) == [
        ("A", 0, 0, 15)
    ]
    model.update(increment)
    assert collect_sorted_rows(model.read(), "load_mean", "n_readings") == [(30, 3)]


def test_previous_model_stays_readable_after_write_task_failure(
    spark, tmp_path, history, increment, monkeypatch
):
    model = IncrementalModel(spark, str(tmp_path))
    model.rebuild(valid_lines(history))
    error_col = raise_error(lit("stopped by the test")).cast("double")
    with monkeypatch.context() as patch, pytest.raises(
        PySparkException, match="by the test"
    ):
        patch.setattr(
            train,
            "_updated_cells",
            lambda df, *_: df.withColumn("load_mean", error_col),
        )
        model.update(increment)
    assert collect_sorted_rows(load_model(spark, model.model_path).cells) == [
        ("A", 0, 0, 15)
    ]
    model.update(increment.limit(0))
    assert collect_sorted_rows(load_model(spark, model.model_path).cells) == [
        ("A", 0, 0, 30)
    ]


@pytest.mark.parametrize("spike", ["9.9e37", "-1.7e308", "999999.999999", "5e-324"])
def test_replaced_outlier_does_not_affect_mean(spark, tmp_path, spike):
    job = ModelUpdater(spark, str(tmp_path))
    job.process(
        make_raw_load_df(
            spark, "b.csv", (MONDAYS[0], "A", spike), (MONDAYS[1], "A", "100")
        ),
        0,
    )
    assert collect_sorted_rows(job.result(), "load_mean") == [
        (pytest.approx(float(spike) / 2 + 50),)
    ]
    job.model.update(
        valid_lines(make_raw_load_df(spark, "a.csv", (MONDAYS[0], "A", "120")))
    )
    assert collect_sorted_rows(job.result(), "load_mean", "n_readings") == [(110.0, 2)]


def count_rows_per_file(directory):
    """Return the row count of each Parquet file, keyed by (path, modification time)."""
    files = Path(directory).rglob("part-*.parquet")
    return {
        (file, file.stat().st_mtime_ns): pq.read_metadata(file).num_rows
        for file in files
    }


@pytest.mark.parametrize(
    ("apply", "n_written"),
    [
        (
            lambda spark, path, raw_df, _: LoadTable(spark, path).merge(
                valid_lines(raw_df)
            ),
            1,
        ),
        (
            lambda spark, path, raw_df, _: CorrectedLoadTable(spark, path).upsert(
                valid_lines(raw_df)
            ),
            2,
        ),
        (
            lambda spark, path, raw_df, batch_id: DailyLoad(spark, path).process(
                raw_df, batch_id
            ),
            2,
        ),
    ],
    ids=["a reading", "a line and its reading", "a line and its day"],
)
def test_single_line_update_appends_only_affected_rows(
    spark, tmp_path, apply, n_written
):
    times = [str(at("2025-11-01", hour)) for hour in range(100)]
    initial_lines = [(time, zone, "1", time) for time in times for zone in "ABC"]
    apply(spark, str(tmp_path), make_raw_load_df(spark, "b.csv", *initial_lines), 0)
    before = count_rows_per_file(tmp_path)
    apply(
        spark,
        str(tmp_path),
        make_raw_load_df(spark, "a.csv", (times[5], "A", "2", times[6])),
        1,
    )
    after = count_rows_per_file(tmp_path)
    assert before.items() <= after.items()
    assert sum(after.values()) - sum(before.values()) == n_written


def test_compaction_does_not_affect_readings_or_next_model_update(
    spark, tmp_path, history, increment
):
    model = IncrementalModel(spark, str(tmp_path))
    model.rebuild(valid_lines(history))
    model.update(increment)
    readings = collect_sorted_rows(model.readings.read())
    assert [Path(path).name for path in model.readings.compact()] == [
        "full=1",
        "changes=2",
    ]
    assert collect_sorted_rows(model.readings.read()) == readings
    model.update(increment)
    assert collect_sorted_rows(model.read(), "load_mean", "n_readings") == [(30, 3)]


def test_extra_timestamp_formats_are_parsed_only_when_specified(
    awkward_spark, tmp_path, caplog
):
    times = [
        "3/9/2025 2:00",
        " 2025-03-09 02:00",
        "2025-03-16 02:00:00",
        "2/30/2025 2:00",
    ]
    lines = [
        (time, "A", str(10 * n)) for n, time in enumerate([*times, "3/9/2025 24:00"], 1)
    ]
    raw_df = make_raw_load_df(awkward_spark, "a.csv", *lines)
    path = f"{tmp_path}/model"
    assert collect_sorted_rows(train.train(raw_df, path)) == [("A", 6, 2, 30)]
    assert "'bad_timestamp': 4" in caplog.text
    formats = ["M/d/yyyy H:mm", "yyyy-MM-dd HH:mm"]
    assert collect_sorted_rows(
        train.train(raw_df, path, formats, with_counts=True)
    ) == [("A", 6, 2, 20, 2)]


@pytest.mark.parametrize("lines", [[], [("10/20/2025 0:00", "A", "5")]])
def test_training_without_valid_lines_preserves_previous_model(
    spark, tmp_path, history, lines
):
    train.train(history, f"{tmp_path}/model")
    with pytest.raises(NoDataError, match="No load line is valid"):
        train.train(make_raw_load_df(spark, "a.csv", *lines), f"{tmp_path}/model")
    assert collect_sorted_rows(load_model(spark, f"{tmp_path}/model").cells) == [
        ("A", 0, 0, 15)
    ]


def test_quarantine_and_ingest_account_for_every_line(
    spark, odd_tables, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "zonewatt")
    raw_df = spark.read.parquet(f"{odd_tables}/load_readings.parquet")
    quarantined_df = quarantine(raw_df, f"{tmp_path}/quarantine")
    assert quarantined_df.count() + clean_load(raw_df).count() == raw_df.count()
    assert "'bad_load' 6" in caplog.text


def test_export_is_globally_sorted_across_part_files(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    readings = [
        (zone, at("2025-01-01", -hour), 1.5) for zone in "CAB" for hour in range(100)
    ]
    export_load(make_df(session, LOAD_SCHEMA, readings), f"{tmp_path}/out")
    assert len(list((tmp_path / "out").glob("part-*"))) > 1
    assert read_csv_output(tmp_path / "out") == (
        "position,zone,timestamp,load_mw",
        [
            f"{n},{zone},{time},1.5"
            for n, (zone, time, _) in enumerate(sorted(readings), 1)
        ],
    )

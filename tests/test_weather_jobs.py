"""Tests for the weather download, refresh and split jobs, and the nightly pipeline."""

import dataclasses
import datetime as dt
import gzip
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.builders import at, make_df, make_raw_load_df, zone_map
from tests.comparison import read_csv_output, collect_sorted_rows
from tests.failures import stopping_at
from zonewatt.errors import MissingColumnError, NoDataError, ZonewattError
from zonewatt.functions.times import DateRange
from zonewatt.jobs import nightly
from zonewatt.jobs.split import read_current_periods, read_periods, split_weather
from zonewatt.jobs.weather import (
    Provider,
    WeatherTable,
    backfill,
    resolve_download_dates,
    download_month,
    refresh_period,
)
from zonewatt.operators.periods import Period, parse_month_periods

NOVEMBER = DateRange.of_month(2025, 11)
TEMP_SCHEMA = "timestamp timestamp_ntz, zone string, temp double"


@pytest.fixture
def provider(spark):
    observations = [
        (42.0, -80.0, "2025-10-31 23:00", 70, 4.0, 0),
        (42.0, -80.0, "2025-11-01 00:00", 71, 3.5, 0),
        (42.0, -80.0, "2025-11-30 23:00", None, -1.0, 0),
        (42.0, -80.0, "2025-12-01 00:00", 80, -1.5, 0),
        (37.5, -78.5, "2025-11-15 12:00", 55, 12.0, 0),
    ]
    schema = (
        "lat double, lon double, time timestamp_ntz, rhum double, temp double, snow double, "
        "issued_at timestamp_ntz"
    )
    zones = {"NORTH": "[42, -80]", "TWIN": "[42, -80]", "south": '["37.5", "-78.5"]'}
    return Provider(
        make_df(spark, schema, [(*row, row[2]) for row in observations]),
        zone_map(spark, **zones, EMPTY="[40, -70]", SHORT="[40]"),
    )


def test_download_month_writes_sorted_rows_with_available_measures(
    provider, tmp_path, caplog
):
    download_month(provider, str(tmp_path))
    assert read_csv_output(tmp_path / "weather_2025_nov.csv") == (
        "timestamp,zone,temp,rhum",
        [
            "2025-11-01 00:00:00,NORTH,3.5,71.0",
            "2025-11-30 23:00:00,NORTH,-1.0,",
            "2025-11-01 00:00:00,TWIN,3.5,71.0",
            "2025-11-30 23:00:00,TWIN,-1.0,",
            "2025-11-15 12:00:00,south,12.0,55.0",
        ],
    )
    assert "'EMPTY' 'no_data'" in caplog.text and "'SHORT' 'bad_coords'" in caplog.text


def test_start_and_end_dates_can_be_overridden_independently(spark):
    raw_df = make_raw_load_df(
        spark, "a.csv", ("2025-11-02 05:00:00",), ("11/12/2025 1:00:00 PM",)
    )
    assert str(resolve_download_dates(raw_df)) == "2025-11-02 to 2025-11-12"
    assert (
        str(resolve_download_dates(raw_df, start="2025-01-01"))
        == "2025-01-01 to 2025-11-12"
    )
    assert (
        str(resolve_download_dates(raw_df, end="2025-12-31"))
        == "2025-11-02 to 2025-12-31"
    )
    assert (
        str(resolve_download_dates(None, "2025-01-01", "2025-01-02"))
        == "2025-01-01 to 2025-01-02"
    )


def test_empty_backfill_preserves_previous_output(provider, tmp_path):
    output_path = tmp_path / "weather.csv"
    coverage_df = backfill(provider, None, str(output_path), "2025-10-31", "2025-10-31")
    assert collect_sorted_rows(coverage_df.filter("n_rows > 0"), "zone", "n_rows") == [
        ("NORTH", 1),
        ("TWIN", 1),
    ]
    with pytest.raises(NoDataError):
        backfill(provider, None, str(output_path), "2025-06-01", "2025-06-30")
    assert len(read_csv_output(output_path)[1]) == 2


@pytest.fixture
def table(spark, tmp_path):
    seed_rows = [
        ("2025-10-01", "NORTH", 1),
        ("2025-11-01", "NORTH", 2),
        ("2025-11-01", "GONE", 3),
    ]
    table = WeatherTable(spark, f"{tmp_path}/weather")
    table.overwrite(make_df(spark, TEMP_SCHEMA, seed_rows))
    return table


def read_temperatures(table):
    return [temp for (temp,) in collect_sorted_rows(table.read(), "temp")]


def test_refresh_overwrites_month_partition_only_on_success(table, provider):
    with pytest.raises(NoDataError):
        table.refresh_month(provider, 2025, 6)
    with pytest.raises(ValueError):
        table.refresh_month(provider, 2025, 13)
    assert read_temperatures(table) == [1, 2, 3]
    for _ in range(2):
        table.refresh_month(provider)
        assert read_temperatures(table) == [-1, -1, 1, 3.5, 3.5, 12]
    files = sorted(Path(table.path).glob("year=2025/month=11/*.parquet"))
    assert pq.read_table(files)["temp"].to_pylist() == [3.5, -1, 3.5, -1, 12]


def test_upsert_preserves_rows_missing_from_provider(table, provider):
    for _ in range(2):
        table.upsert_month(provider)
        assert read_temperatures(table) == [-1, -1, 1, 3, 3.5, 3.5, 12]


def test_resume_backfill_does_not_insert_duplicates(table, provider):
    assert table.resume_backfill(provider, NOVEMBER).count() == 4
    assert table.resume_backfill(provider, NOVEMBER).count() == 0
    assert read_temperatures(table) == [-1, -1, 1, 2, 3, 3.5, 12]


@pytest.fixture
def archive(tmp_path):
    days = [
        "2017-12-31",
        "2018-01-01",
        "2024-02-29",
        "2025-01-01",
        "2025-10-31",
        "2025-11-01",
    ]
    lines = [f"{day} 00:00:00,NaN,kept" for day in [*days, "2025-12-01", "junk"]]
    (tmp_path / "all.csv").write_text("\n".join(["Obs_Time,temp,year", *lines]))
    (tmp_path / "new.csv").write_text(
        "timestamp,temp,year\n11/9/2025 1:00:00 PM,7,new\n"
    )
    return tmp_path


def test_split_preserves_all_columns_and_reports_row_counts(spark, archive, caplog):
    report = split_weather(spark, f"{archive}/all.csv", f"{archive}/out")
    assert (report.processed, report.unrouted) == (7, 2)
    assert report.written == {"2018": 1, "2024": 1, "2025_jan_oct": 2, "2025_nov": 1}
    assert read_csv_output(archive / "out/periods/weather_period=2024") == (
        "timestamp,temp,year",
        ["2024-02-29 00:00:00,,kept"],
    )
    assert "2 rows lie outside all periods" in caplog.text


@pytest.mark.parametrize(("overwrite", "n_surviving"), [(False, 4), (True, 0)])
def test_split_rerun_does_not_append_or_modify_unrelated_files(
    spark, archive, overwrite, n_surviving
):
    split_weather(spark, f"{archive}/all.csv", str(archive))
    for _ in range(2):
        split_weather(spark, f"{archive}/new.csv", str(archive), overwrite)
    df = read_periods(
        spark, str(archive), "timestamp timestamp_ntz, temp double, year string"
    )
    assert collect_sorted_rows(df, "year") == [("kept",)] * n_surviving + [("new",)]
    assert (archive / "all.csv").exists()


def test_split_accepts_custom_periods_including_empty_ones(spark, archive):
    def run_split(*periods):
        return split_weather(
            spark, f"{archive}/all.csv", f"{archive}/out", periods=periods
        )

    assert run_split(Period("autumn", 2025, 10, 12), Period("old", 2017)).unrouted == 3
    assert run_split(Period("future", 2040)).unrouted == 7


def test_split_accepts_arbitrary_column_names(spark, tmp_path):
    (tmp_path / "in.csv").write_text(
        'period,Obs.Time,wind (km/h)\n"a,b",2018-05-01T01:00:00, 7\n'
    )
    split_weather(spark, f"{tmp_path}/in.csv", str(tmp_path))
    assert read_csv_output(tmp_path / "periods/weather_period=2018") == (
        "period,timestamp,wind (km/h)",
        ['"a,b",2018-05-01 01:00:00, 7'],
    )


def test_split_requires_timestamp_column(spark, tmp_path):
    (tmp_path / "days.csv").write_text("day,zone\n2025-01-01 00:00:00,A\n")
    with pytest.raises(MissingColumnError):
        split_weather(spark, f"{tmp_path}/days.csv", f"{tmp_path}/out")


def test_nightly_restart_runs_only_unfinished_jobs(spark, provider, tmp_path):
    raw_df = make_raw_load_df(
        spark, "a.csv", *((str(at("2025-10-31", n)), "A", "5") for n in range(30))
    )
    nightly_run = nightly.NightlyRun(
        spark, raw_df, provider, dt.date(2025, 11, 12), str(tmp_path)
    )
    with pytest.raises(ZonewattError, match="needs the output of download"):
        nightly_run.run(only="split")
    with stopping_at(nightly, "read_periods"):
        nightly_run.run()
    assert (tmp_path / "periods").exists() and not nightly_run.is_finished("split")

    assert collect_sorted_rows(
        dataclasses.replace(nightly_run, raw_load=None).run()
    ) == [
        ("download", 4, 2),
        ("predict", 24, 1),
        ("renew", 5, 3),
        ("split", 4, 2),
        ("train", 30, 1),
    ]
    assert read_periods(spark, str(tmp_path)).count() == 2 + 5

    next_run = dataclasses.replace(nightly_run, forecast_date=dt.date(2025, 11, 13))
    next_run.run(stop_after="predict")
    assert {path.name for path in tmp_path.glob("predictions/*")} == {
        "11-12.csv",
        "11-13.csv",
    }


@pytest.mark.parametrize("overwrite", [False, True])
def test_split_rejects_files_with_reordered_columns(spark, tmp_path, overwrite):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.csv").write_text("time,temp,rhum\n2018-05-01 01:00:00,5,80\n")
    split_weather(spark, f"{tmp_path}/in", str(tmp_path), overwrite)
    (tmp_path / "in/b.csv").write_text("time,rhum,temp\n2018-05-01 02:00:00,80,5\n")
    with pytest.raises(Exception, match="header"):
        split_weather(spark, f"{tmp_path}/in", str(tmp_path), overwrite)
    assert read_csv_output(tmp_path / "periods/weather_period=2018")[1] == [
        "2018-05-01 01:00:00,5,80"
    ]


def test_refresh_overwrites_only_target_period_unless_source_is_empty(
    spark, provider, archive
):
    def get_file_mtimes():
        return {
            path: path.stat().st_mtime_ns for path in (archive / "out").rglob("part-*")
        }

    split_weather(spark, f"{archive}/all.csv", f"{archive}/out")
    other_mtimes = {
        path: mtime
        for path, mtime in get_file_mtimes().items()
        if "2025_nov" not in str(path)
    }
    for _ in range(2):
        refresh_period(provider, f"{archive}/out")
    assert read_csv_output(archive / "out/periods/weather_period=2025_nov")[1] == [
        "2025-11-01 00:00:00,NORTH,3.5,71.0",
        "2025-11-30 23:00:00,NORTH,-1.0,",
        "2025-11-01 00:00:00,TWIN,3.5,71.0",
        "2025-11-30 23:00:00,TWIN,-1.0,",
        "2025-11-15 12:00:00,south,12.0,55.0",
    ]
    refreshed_mtimes = get_file_mtimes()
    assert other_mtimes and other_mtimes.items() <= refreshed_mtimes.items()
    with pytest.raises(NoDataError):
        refresh_period(provider, f"{archive}/out", 2030, 1)
    assert get_file_mtimes() == refreshed_mtimes


def test_refreshed_month_supersedes_overlapping_rows_in_wider_period(
    spark, provider, tmp_path
):
    (tmp_path / "all.csv").write_text(
        "timestamp,zone,temp,rhum\n"
        "2024-10-31 23:00:00,NORTH,1,50\n"
        "2025-09-30 23:00:00,NORTH,2,50\n"
        "2025-10-01 00:00:00,EMPTY,99,50\n"
        "2025-10-31 23:00:00,NORTH,99,50\n"
        "2025-11-01 00:00:00,NORTH,3,50\n"
    )
    output_dir = f"{tmp_path}/out"
    schema = f"{TEMP_SCHEMA}, rhum double"
    split_weather(spark, f"{tmp_path}/all.csv", output_dir)
    assert read_current_periods(spark, output_dir, schema).count() == 5
    refresh_period(provider, output_dir, 2025, 10)
    assert collect_sorted_rows(
        read_current_periods(spark, output_dir, schema), "period", "zone", "temp"
    ) == [
        ("2024", "NORTH", 1.0),
        ("2025_jan_oct", "NORTH", 2.0),
        ("2025_nov", "NORTH", 3.0),
        ("2025_oct", "NORTH", 4.0),
        ("2025_oct", "TWIN", 4.0),
    ]
    assert read_periods(spark, output_dir, schema).filter("temp = 99").count() == 2


def test_parse_month_periods_accepts_only_single_month_labels():
    labels = [
        "2024",
        "2025_jan_oct",
        "2025_oct",
        "0_jan",
        "2025_xyz",
        "old_2025_oct",
        "",
    ]
    assert parse_month_periods(labels) == [Period("2025_oct", 2025, 10, 10)]


def test_saved_report_lists_all_skipped_zones(spark, provider, tmp_path):
    skipped_zones = {f"Z{n}": "[0, 0]" if n % 2 else "broken" for n in range(25)}
    provider = Provider(
        provider.observations, zone_map(spark, NORTH="[42, -80]", **skipped_zones)
    )
    WeatherTable(spark, f"{tmp_path}/table").refresh_month(provider)
    refresh_period(provider, f"{tmp_path}/split")
    for report_path in ("table_2025_nov_zones", "split/2025_nov_zones"):
        report_df = spark.read.parquet(f"{tmp_path}/{report_path}").dropna()
        assert collect_sorted_rows(report_df, "zone") == [
            (zone,) for zone in sorted(skipped_zones)
        ]


def test_nightly_run_writes_weather_as_gzipped_csv(spark, provider, tmp_path):
    raw_df = make_raw_load_df(
        spark, "a.csv", *((str(at("2025-10-31", n)), "A", "5") for n in range(30))
    )
    nightly_run = nightly.NightlyRun(
        spark, raw_df, provider, dt.date(2025, 11, 12), str(tmp_path)
    )
    for job in ("download", "split", "renew"):
        nightly_run.run(only=job)
    for output_dir, n_rows in (("weather.csv", 4), ("periods", 2 + 5)):
        files = (tmp_path / output_dir).rglob("part-*")
        lines_per_file = [
            gzip.decompress(file.read_bytes()).decode().splitlines() for file in files
        ]
        assert {lines[0] for lines in lines_per_file} == {"timestamp,zone,temp,rhum"}
        assert sum(len(lines) - 1 for lines in lines_per_file) == n_rows

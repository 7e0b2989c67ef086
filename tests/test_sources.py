"""Tests for file ingestion, zone map I/O, partitioned tables and the shared workspace."""

import json
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, spark_partition_id

from tests.builders import LOAD_SCHEMA, make_df
from tests.comparison import collect_sorted_rows
from tests.odd_tables import ZONE_COORDS
from zonewatt import workspace
from zonewatt.errors import (
    MissingColumnError,
    NoDataError,
    UnsafeOverwriteError,
    ZonewattError,
)
from zonewatt.jobs.train import train_from_files
from zonewatt.plans.weather_steps import scan_zone_coords
from zonewatt.sources.csv_files import scan_load_files, scan_weather_files
from zonewatt.sources.csv_tables import read_csv, write_csv
from zonewatt.sources.deliveries import unpack_delivery
from zonewatt.sources.parquet_tables import MonthlyTable
from zonewatt.sources.zone_map import _read_json_members, read_zones, write_zone_map

HEADER = "datetime_beginning_ept,load_area,mw\n"


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2k")
    lines = [f"{n},zone,time\r\n" + "\r\n" * (n % 7 == 0) for n in range(1, 2_001)]
    (tmp_path / "big.csv").write_text(
        "\n" * 3_000 + "MW,load_area," + HEADER + "".join(lines)
    )
    df = scan_load_files(session, f"{tmp_path}/*.csv").numbered()
    assert collect_sorted_rows(df, "line_no", "mw") == [
        (n, str(n)) for n in range(1, 2_001)
    ]


@pytest.mark.parametrize("pattern", ["/*.csv", ""])
def test_scan_raises_when_no_files_match(spark, tmp_path, pattern):
    with pytest.raises(NoDataError, match="No file matches"):
        scan_load_files(spark, f"{tmp_path}{pattern}")


@pytest.mark.parametrize(
    "content", ["", "datetime_beginning_ept,load_area, mw\nt,z,1\n"]
)
def test_file_missing_columns_raises_or_is_skipped_and_reported(
    spark, tmp_path, caplog, content
):
    (tmp_path / "good.csv").write_text(HEADER + "t,z,1\n")
    (tmp_path / "bad.csv").write_text(content)
    with pytest.raises(MissingColumnError, match=r"bad\.csv.*mw"):
        scan_load_files(spark, f"{tmp_path}/*.csv")

    scan = scan_load_files(spark, f"{tmp_path}/*.csv", skip_incomplete=True)
    assert collect_sorted_rows(scan.numbered(), "file_name") == [("good.csv",)]
    assert collect_sorted_rows(scan.skipped, "file_name") == [("bad.csv",)]
    assert "bad.csv" in caplog.text


def test_training_reports_all_skipped_files_without_materializing_input(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "20k")
    lines = (f"2025-11-03 05:00:00,a,{n}\n" for n in range(7, 3_000))
    (tmp_path / "good.csv").write_text(HEADER + "".join(lines))
    for n in range(25):
        (tmp_path / f"bad{n}.csv").write_text("mw\n1\n" * (n % 2))
    scratch_dir = Path(workspace.get_shared_folder(spark).removeprefix("file:"))
    existing = set(scratch_dir.iterdir())

    pattern = f"{tmp_path}/*.csv"
    model = train_from_files(
        session, pattern, f"{tmp_path}/model", skip_incomplete=True
    )
    assert collect_sorted_rows(model) == [("A", 0, 5, 7)]
    skipped_df = spark.read.parquet(f"{tmp_path}/model_skipped_files")
    assert collect_sorted_rows(skipped_df, "file_name") == sorted(
        (f"bad{n}.csv",) for n in range(25)
    )
    new_files = [
        file
        for path in set(scratch_dir.iterdir()) - existing
        for file in path.rglob("part-*")
    ]
    assert sum(pq.read_metadata(file).num_rows for file in new_files) == 26 + 1


def test_large_csv_is_read_into_multiple_partitions(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2k")
    (tmp_path / "big.csv").write_text(",a,a\n" + "1,2,3\n" * 2_000)
    df = read_csv(session, f"{tmp_path}/big.csv")
    assert df.select(spark_partition_id()).distinct().count() > 1
    assert collect_sorted_rows(df) == [("1", "2", "3")] * 2_000


def test_weather_file_requires_timestamp_column(spark, tmp_path):
    (tmp_path / "days.csv").write_text("day,zone,temp\n2025-01-01 00:00:00,N,1\n")
    with pytest.raises(MissingColumnError, match="timestamp"):
        scan_weather_files(spark, str(tmp_path))


def test_unpack_delivery_prevents_path_traversal(spark, tmp_path):
    # Use a synthetic file name to simulate a path traversal attempt.
    files_df = make_df(
        spark, "file_name string, content string", [("../escaped.csv", "x")]
    )
    unpack_delivery(files_df, f"{tmp_path}/files")
    assert [path.parent.name for path in tmp_path.rglob("*.csv")] == ["files"]


def test_invalid_zone_entries_do_not_affect_valid_entries(spark, tmp_path, caplog):
    path = tmp_path / "zones.json"
    path.write_text(
        '{"A": [0, 0], "b ": ["37.5", "-78.5", 1], "SHORT": [4], "SCALAR": 5, "A": [42.0, -80]}'
    )
    assert collect_sorted_rows(read_zones(spark, str(path))) == [
        ("A", 42.0, -80.0, True),
        ("SCALAR", None, None, False),
        ("SHORT", None, None, False),
        ("b ", 37.5, -78.5, True),
    ]
    assert "SHORT" in caplog.text


def test_zone_map_must_be_json_object(spark, tmp_path):
    with pytest.raises(NoDataError):
        read_zones(spark, f"{tmp_path}/zones.json")
    (tmp_path / "zones.json").write_text("[1, 2]")
    with pytest.raises(PySparkException, match="not a JSON object"):
        read_zones(spark, f"{tmp_path}/zones.json")


@pytest.mark.parametrize(
    "text", ['{"A": 1, "B": [3', '{"A": 1, "B": 3', '{"A": 1,, "B": 2}']
)
def test_malformed_zone_map_is_rejected(spark, tmp_path, text):
    # The malformed JSON is synthetic test data.
    (tmp_path / "zones.json").write_text(text)
    with pytest.raises(PySparkException, match="not a JSON object"):
        read_zones(spark, f"{tmp_path}/zones.json")


@pytest.mark.parametrize("indent", [None, 2])
def test_zone_map_is_parsed_incrementally_across_input_splits(spark, tmp_path, indent):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    zones = {f'{n}, "}}]\\': [n, -n, {"note": "[,"}] for n in range(500)}
    (tmp_path / "zones.json").write_text(json.dumps(zones, indent=indent))
    zones_df = read_zones(session, f"{tmp_path}/zones.json")
    assert collect_sorted_rows(zones_df) == sorted(
        (zone, *point[:2], True) for zone, point in zones.items()
    )


def test_single_zone_map_file_is_parsed_in_multiple_partitions(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    zones = {f"Z{n}": [n, -n] for n in range(200)}
    zones |= {"[," * 1_500: [1, 2], "WIDE": list(range(900)), "x" * 3_000: [3, '\\",}']}
    (tmp_path / "zones.json").write_text(json.dumps(zones))
    members_df = _read_json_members(session, f"{tmp_path}/zones.json")
    rows = members_df.select("member", spark_partition_id()).collect()
    entries = [entry for member, _ in rows for entry in json.loads(member).items()]
    assert len(rows) == len(zones) and dict(entries) == zones
    assert len({partition_id for _, partition_id in rows}) > 1


def test_empty_zone_map_round_trip(spark, tmp_path):
    write_zone_map(make_df(spark, "zone string, coords string", []), f"{tmp_path}/map")
    assert collect_sorted_rows(read_zones(spark, f"{tmp_path}/map")) == []


def test_zone_map_round_trip(spark, odd_tables, tmp_path):
    write_zone_map(
        spark.read.parquet(f"{odd_tables}/zone_coords.parquet"), f"{tmp_path}/map"
    )
    [file] = (tmp_path / "map").glob("part-*")
    written = json.loads(file.read_text())
    read_back = scan_zone_coords(spark, odd_tables).collect()
    assert {zone: json.loads(coords or "null") for zone, coords in read_back} == written
    assert written.keys() == ZONE_COORDS.keys()
    for zone, coords in ZONE_COORDS.items():
        if zone in ("BROKEN", "TRAILING"):
            assert written[zone] == coords
        elif zone != "HUGE":
            assert written[zone] == json.loads(coords or "null")


@pytest.fixture
def table(spark, tmp_path):
    table = MonthlyTable(spark, f"{tmp_path}/load", LOAD_SCHEMA)
    table.overwrite(
        make_df(spark, LOAD_SCHEMA, [("A", "2025-10-31", 1), ("A", "2025-11-01", 2)])
    )
    return table


def doubled(rows):
    return rows.withColumn("load_mw", col("load_mw") * 2)


def test_update_does_not_rewrite_other_partitions(table):
    october_files = table.read_months([(2025, 10)]).inputFiles()
    table.update_months([(2025, 11), (2030, 1)], doubled)
    assert collect_sorted_rows(table.read(), "load_mw") == [(1,), (4,)]
    assert table.read_months([(2025, 10)]).inputFiles() == october_files


def test_staging_failure_leaves_table_unchanged(table):
    def failing_transform(rows):
        return rows.withColumn("load_mw", raise_error(lit("stopped")).cast("double"))

    with pytest.raises(PySparkException, match="stopped"):
        table.update_months([(2025, 11)], failing_transform)
    table.recover()
    assert collect_sorted_rows(table.read(), "load_mw") == [(1,), (2,)]


def test_partition_corrupted_during_publish_stays_readable_and_is_recovered(table):
    table.stage(doubled(table.read_months([(2025, 11)])))
    # Corrupt the files to simulate an interrupted copy.
    for file in Path(table.path).glob("year=2025/month=11/*.parquet"):
        file.write_bytes(b"cut off")
    assert collect_sorted_rows(table.read(), "load_mw") == [(1,), (4,)]
    table.update_months([(2025, 11)], doubled)
    assert collect_sorted_rows(table.read(), "load_mw") == [(1,), (8,)]


@pytest.mark.parametrize("write", [write_csv, workspace.save_parquet])
def test_writers_only_overwrite_previous_output(spark, tmp_path, write):
    (tmp_path / "notes.txt").write_text("keep me")
    for _ in range(2):
        write(spark.range(3), f"{tmp_path}/output")
    for unsafe_path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(UnsafeOverwriteError):
            write(spark.range(3), str(unsafe_path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def fake_session(master, checkpoint_dir):
    folders = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: folders[-1],
        setCheckpointDir=folders.append,
    )
    return SimpleNamespace(
        conf={"spark.checkpoint.dir": checkpoint_dir}, sparkContext=context
    )


def test_checkpoint_dir_is_required_outside_local_mode():
    assert (
        workspace.get_shared_folder(fake_session("yarn", "hdfs:///shared"))
        == "hdfs:///shared"
    )
    assert Path(workspace.get_shared_folder(fake_session("local[2]", None))).is_dir()
    with pytest.raises(ZonewattError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(fake_session("yarn", None))

"""Test the CLI end to end, from CSV exports and a zone map to all outputs."""

import pyarrow.parquet as pq

from tests.builders import make_arrow_table, make_raw_load_df
from tests.comparison import read_csv_output, collect_sorted_rows
from zonewatt.cli import main
from zonewatt.jobs.train import load_model


def test_batch_jobs_run_end_to_end(spark, tmp_path):
    lines = "".join(f"11/5/2025_{hour},a,{hour}\n" for hour in range(24))
    (tmp_path / "load.csv").write_text("datetime_beginning_ept,load_area,mw\n" + lines)
    (tmp_path / "zones.json").write_text('{"A": [1, 2]}')
    observations = [(1, 2, "2025-11-05 10:00", 7), (1, 2, "2025-11-06", 8)]
    schema = "lat double, lon double, time timestamp_ntz, temp double"
    pq.write_table(
        make_arrow_table(schema, observations), tmp_path / "observations.parquet"
    )

    load_args = "--load ~/load*.csv --time-format M/d/yyyy_H"
    provider_args = "--zone-map ~/zones.json --observations ~/observations.parquet"
    for command in (
        f"train {load_args} --model ~/model",
        "predict --date 2025-11-12 --model ~/model --zones A,,b --out ~/forecast",
        f"download {load_args} {provider_args} --out ~/weather",
        "split --weather ~/weather --folder ~/split",
        f"renew {provider_args} --folder ~/split",
    ):
        assert (
            main([arg.replace("~", str(tmp_path)) for arg in command.split()], spark)
            == 0
        )

    assert len(read_csv_output(tmp_path / "forecast")[1]) == 48
    partition_dir = tmp_path / "split/periods/weather_period=2025_nov"
    expected_lines = ["2025-11-05 10:00:00,A,7.0", "2025-11-06 00:00:00,A,8.0"]
    assert read_csv_output(partition_dir) == ("timestamp,zone,temp", expected_lines)
    assert {file.parent for file in (tmp_path / "split").rglob("*.csv")} == {
        partition_dir
    }


def test_stream_processes_available_files_and_stops(spark, tmp_path):
    command = [
        "stream",
        "model",
        "--inbox",
        f"{tmp_path}/inbox",
        "--folder",
        f"{tmp_path}/live",
    ]
    for day, load in ((3, "10"), (10, "20")):
        lines = make_raw_load_df(
            spark, f"{day}.csv", (f"2025-11-{day:02} 05:00:00", "a", load)
        )
        lines.write.mode("append").parquet(f"{tmp_path}/inbox")
        assert main(command, spark) == 0
    assert collect_sorted_rows(load_model(spark, f"{tmp_path}/live/model").cells) == [
        ("A", 0, 5, 15)
    ]


def test_missing_input_logs_error_and_returns_nonzero_exit_code(
    spark, tmp_path, caplog
):
    assert main(["train", "--load", f"{tmp_path}/*.csv"], spark) == 1
    assert "No file matches" in caplog.text


def test_named_query_writes_parquet_output(spark, odd_tables, tmp_path):
    output_path = f"{tmp_path}/out"
    assert (
        main(
            ["query", "unrouted_rows", "--tables", odd_tables, "--out", output_path],
            spark,
        )
        == 0
    )
    assert spark.read.parquet(output_path).count() == 2

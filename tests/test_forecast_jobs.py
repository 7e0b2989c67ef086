"""Test the training and forecast jobs on small CSV files against hand-computed results."""

import datetime as dt
import logging

import pytest

from tests.builders import make_df
from tests.comparison import read_csv_output, collect_sorted_rows
from zonewatt.errors import InvalidModelError
from zonewatt.functions.times import DateRange
from zonewatt.jobs.predict import (
    serve_forecast_requests,
    forecast_path,
    predict_day,
    predict_days,
)
from zonewatt.jobs.train import load_model, train_from_files
from zonewatt.operators import forecast_requests
from zonewatt.operators.baseline import Baseline
from zonewatt.schemas import FORECAST_REQUEST_SCHEMA, MODEL_SCHEMA

# These exports are synthetic test data.
EXPORTS = {
    "load_a.csv": """Datetime_Beginning_EPT,Load_Area,MW,note
2025-11-03 00:00:00, north ,100,padded lower-case zone
2025-11-03 00:00:00,NORTH,999,repeat in the same file
2025-11-10 00:00:00,NORTH,101,beats the repeat in the next file
2025-11-04 00:00:00,NORTH,,no load so the next file wins
2025-11-02 01:00:00,NORTH,50,first 01:00 of the clock change
2025-11-02 01:00:00,NORTH,70,second 01:00 is lost
junk,NORTH,5,bad time
2025-11-12 00:00:00,,5,no zone
""",
    "load_b.csv": """mw,load_area,datetime_beginning_ept
888,NORTH,11/10/2025 12:00:00 AM
200,North,11/4/2025 12:00:00 AM
11.5,SOUTH,11/3/2025 12:00:00 AM
NaN,SOUTH,11/4/2025 12:00:00 AM
""",
    "load_c.csv": "datetime_beginning_ept,load_area,mw\n"
    + "".join(f"2025-11-05 {hour:02}:00:00,FILL,10\n" for hour in range(1, 24)),
}


@pytest.fixture(scope="module")
def exports(tmp_path_factory):
    exports_dir = tmp_path_factory.mktemp("exports")
    for name, content in EXPORTS.items():
        (exports_dir / name).write_text(content)
    return exports_dir


@pytest.fixture(scope="module")
def model_path(spark, exports):
    train_from_files(spark, f"{exports}/load_*.csv", f"{exports}/model")
    return f"{exports}/model"


def test_model_averages_first_valid_readings(spark, model_path):
    assert collect_sorted_rows(load_model(spark, model_path).cells) == [
        *(("FILL", 2, hour, 10) for hour in range(1, 24)),
        ("NORTH", 0, 0, 100.5),
        ("NORTH", 1, 0, 200),
        ("NORTH", 6, 1, 50),
        ("SOUTH", 0, 0, 11.5),
    ]


def test_predict_day_uses_fallback_tiers_and_writes_csv(
    awkward_spark, model_path, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "zonewatt")
    output_path = tmp_path / "forecast.csv"
    wednesday_df = predict_day(
        awkward_spark, "2025-11-19", model_path, out_path=str(output_path)
    )
    monday_df = predict_day(
        awkward_spark, "2025-11-17 14:30", model_path, out_path=str(output_path)
    )
    assert set(
        collect_sorted_rows(
            monday_df.union(wednesday_df), "zone", "timestamp", "tier", "pred_load_mw"
        )
    ) >= {
        ("NORTH", "2025-11-17 00:00:00", 1, 100),
        ("SOUTH", "2025-11-17 00:00:00", 1, 12),
        ("NORTH", "2025-11-17 01:00:00", 2, 50),
        ("NORTH", "2025-11-19 00:00:00", 2, 150),
        ("FILL", "2025-11-17 00:00:00", 3, 104),
        ("SOUTH", "2025-11-17 01:00:00", 3, 30),
    }
    header, lines = read_csv_output(output_path)
    assert header == "date,zone,timestamp,pred_load_mw"
    assert lines[0] == "2025-11-17,FILL,2025-11-17 00:00:00,104"
    assert len(lines) == 72 and lines == sorted(lines)
    assert "72 forecast rows" in caplog.text


def test_default_output_path_uses_month_and_day():
    assert forecast_path(dt.date(2025, 3, 9)) == "predictions/03-09.csv"


def test_requested_zones_preserve_order_duplicates_and_case(
    spark, model_path, tmp_path
):
    predict_day(
        spark,
        "2025-11-17",
        model_path,
        ["SOUTH", "north", "SOUTH"],
        str(tmp_path / "out"),
    )
    assert read_csv_output(tmp_path / "out")[1][::24] == [
        "2025-11-17,SOUTH,2025-11-17 00:00:00,12",
        "2025-11-17,north,2025-11-17 00:00:00,104",
        "2025-11-17,SOUTH,2025-11-17 00:00:00,12",
    ]
    assert predict_day(
        spark, "2025-11-17", model_path, [], str(tmp_path / "none")
    ).isEmpty()


def test_hour_missing_from_all_zones_fails_before_writing(spark, exports, tmp_path):
    train_from_files(spark, f"{exports}/load_[ab].csv", f"{tmp_path}/model")
    with pytest.raises(InvalidModelError, match=r"hours \[2, 3"):
        predict_day(
            spark, "2025-11-17", f"{tmp_path}/model", out_path=f"{tmp_path}/out"
        )
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    "cell",
    [
        ("A", 0, 0, 2),
        ("A", 0, 1, None),
        ("A", 0, 1, float("nan")),
        ("A", 7, 0, 1),
        (None, 0, 0, 1),
    ],
)
def test_rejects_malformed_model(spark, cell):
    with pytest.raises(InvalidModelError):
        Baseline.from_cells(make_df(spark, MODEL_SCHEMA, [("A", 0, 0, 1), cell]))


def test_rerun_overwrites_only_requested_dates(spark, model_path, tmp_path):
    def predict_november(start_day, end_day):
        dates = DateRange(dt.date(2025, 11, start_day), dt.date(2025, 11, end_day))
        predict_days(spark, dates, model_path, str(tmp_path))

    def read_predictions(file_name):
        return [
            line.rpartition(",")[2] for line in read_csv_output(tmp_path / file_name)[1]
        ]

    predict_november(2, 3)
    original_files = sorted((tmp_path / "11-02.csv").iterdir())
    predict_november(3, 9)
    assert sorted((tmp_path / "11-02.csv").iterdir()) == original_files
    assert len(read_predictions("11-03.csv")) == 72
    assert read_predictions("11-02.csv") == read_predictions("11-09.csv")


def test_forecasts_are_written_in_request_order(
    spark, model_path, tmp_path, caplog, monkeypatch
):
    monkeypatch.setattr(forecast_requests, "ZONES_PER_PAGE", 2)
    requests = [
        (10, "2025-11-01", "2025-11-17", "SOUTH,FILL"),
        (2, "2025-11-01", "2025-11-17", ""),
        (10, "2025-11-01", "2025-11-17", "SOUTH,FILL"),
        (777, "2025-11-01", "soon", "SOUTH"),
    ]
    serve_forecast_requests(
        make_df(spark, FORECAST_REQUEST_SCHEMA, requests), model_path, f"{tmp_path}/out"
    )
    first_hour_rows = [
        line.split(",") for line in read_csv_output(tmp_path / "out")[1][::24]
    ]
    assert [(fields[0], fields[3]) for fields in first_hour_rows] == [
        *(("2", zone) for zone in ("FILL", "NORTH", "SOUTH")),
        *(("10", zone) for zone in ("SOUTH", "FILL")),
    ]
    assert "invalid date (1): 777" in caplog.text

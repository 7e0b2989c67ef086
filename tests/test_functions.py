"""Test column functions against explicit expected values and Python's built-in parsers."""

import csv
import datetime as dt
import io

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, transform

from tests.builders import at, make_df
from zonewatt.functions import numbers, text, times
from zonewatt.functions.geo import great_circle_km

batch_settings = settings(
    max_examples=5, deadline=None, database=None, derandomize=True
)


def apply(spark, column_fn, values, data_type="string"):
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return [row[0] for row in df.select(column_fn(col("value"))).collect()]


@batch_settings
@given(
    values=st.lists(st.text(text.WHITE_SPACE + "a~é\u200b€", max_size=6), min_size=60)
)
def test_strip_matches_python(spark, values):
    assert apply(spark, text.strip, values) == [value.strip() for value in values]


def test_normalize_zone_uses_unicode_uppercasing(spark):
    raw_zones = ["\xa0ñor1\t", "straße", " ", None]
    assert apply(spark, text.normalize_zone, raw_zones) == ["ÑOR1", "STRASSE", "", None]


@batch_settings
@given(
    records=st.lists(st.lists(st.text('a ,"\\é', max_size=5), min_size=1), min_size=30)
)
def test_csv_fields_round_trip(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    lines = buffer.getvalue().splitlines()
    fields = apply(
        spark, lambda line: transform(text.split_csv(line), text.unquote), lines
    )
    assert fields == records


def test_long_quoted_field_is_not_truncated(spark):
    line = '"' + 'x,""' * 50_000 + '",end'
    [fields] = apply(
        spark, lambda line: transform(text.split_csv(line), text.unquote), [line]
    )
    assert fields == ['x,"' * 50_000, "end"]


@batch_settings
@given(
    values=st.lists(st.datetimes().map(lambda t: t.replace(microsecond=0)), min_size=40)
)
def test_parse_timestamp_supports_all_three_formats(awkward_spark, values):
    values = [
        *values,
        at("2025-03-09 02:30"),
        at("2025-11-02 00:00"),
        at("2025-11-02 12:00"),
    ]
    inputs = [time.isoformat(separator) for separator in " T" for time in values]
    inputs += [
        f"{t.month}/{t.day}/{t.year:04} {t.hour % 12 or 12}:{t:%M:%S %p}"
        for t in values
    ]
    assert apply(awkward_spark, times.parse_timestamp, inputs) == values * 3


def test_parse_timestamp_returns_null_for_invalid_or_unsupported_input(spark):
    inputs = [
        *(
            "2025-02-29 00:00:00",
            "2025-11-03 24:00:00",
            "2025-11-03 10:00:60",
            "2025-11-03",
        ),
        *(
            "0000-01-01 00:00:00",
            "2025-1-3 4:05:06",
            "2025-11-03 10:00:00Z",
            "now",
            "",
            None,
        ),
        *(
            "2/30/2025 1:00:00 AM",
            "1/1/2025 0:00:00 AM",
            "1/1/2025 13:00:00 PM",
            "1/1/25 1:00 PM",
        ),
    ]
    assert set(apply(spark, times.parse_timestamp, inputs)) == {None}


def test_parse_decimal_accepts_only_finite_decimals(spark):
    valid = {"5": 5.0, "-.5": -0.5, "+5.": 5.0, "1.5E-2": 0.015, "0": 0.0}
    invalid = [
        "NaN",
        "Infinity",
        "1e999",
        "1,204.5",
        "5d",
        "0x1p3",
        "88 MW",
        "--",
        ".",
        "",
        None,
    ]
    assert apply(spark, numbers.parse_decimal, [*valid, *invalid]) == [
        *valid.values(),
        *[None] * 11,
    ]


def test_round_half_even_tolerates_floating_point_error(spark):
    cases = {
        100.5: 100,
        11.5: 12,
        -2.5: -2,
        2.5 + 1e-12: 2,
        3.5 - 1e-12: 4,
        2.5 + 1e-6: 3,
        7.2: 7,
    }
    assert apply(spark, numbers.round_half_even, cases, "double") == list(
        cases.values()
    )


def test_dst_transitions(awkward_spark):
    local = [
        "2025-11-02 01:30",
        "2025-11-02 02:00",
        "2025-03-09 02:30",
        "2025-03-09 03:00",
    ]
    utc = [
        "2025-11-02 05:30",
        "2025-11-02 07:00",
        "2025-03-09 07:30",
        "2025-03-09 07:00",
    ]
    assert apply(awkward_spark, times.to_utc, local, "timestamp_ntz") == list(
        map(at, utc)
    )
    days = apply(awkward_spark, times.hours_of_day, local, "timestamp_ntz")
    assert all([time.hour for time in day] == list(range(24)) for day in days)


def test_floor_and_ceil_to_hour_before_and_after_epoch(awkward_spark):
    values = ["1969-12-31 23:59:59", "2025-03-09 02:00:00.000001", "2025-03-09 02:00"]
    floors = apply(awkward_spark, times.floor_to_hour, values, "timestamp_ntz")
    ceilings = apply(awkward_spark, times.ceil_to_hour, values, "timestamp_ntz")
    assert floors == [
        at("1969-12-31 23:00"),
        at("2025-03-09 02:00"),
        at("2025-03-09 02:00"),
    ]
    assert ceilings == [
        at("1970-01-01"),
        at("2025-03-09 03:00"),
        at("2025-03-09 02:00"),
    ]


def test_month_ranges():
    assert times.DateRange.of_month(2024, 2).last == dt.date(2024, 2, 29)
    with pytest.raises(ValueError):
        times.DateRange.of_month(2025, 13)


def test_great_circle_distance_across_antimeridian(spark):
    distance_km = (
        spark.range(1)
        .select(great_circle_km(*map(lit, (0, 179.5, 0, -179.5))))
        .first()[0]
    )
    assert distance_km == pytest.approx(111.19493)

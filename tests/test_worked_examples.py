"""Tests of named queries on small datasets with hand-computed expected results.

2025-10-06 and 2025-11-03 are Mondays. DST transitions occur on 2025-03-09 and 2025-11-02.
"""

import math

import pyarrow.parquet as pq
import pytest

from tests.builders import make_arrow_table, at
from tests.comparison import collect_sorted_rows
from zonewatt.plans.catalog import discover_queries
from zonewatt.schemas import (
    FORECAST_REQUEST_SCHEMA,
    OBSERVATION_SCHEMA,
    RAW_LOAD_SCHEMA,
)

QUERIES = discover_queries()
WEEK_HOURS = 168


@pytest.fixture
def run(awkward_spark, tmp_path):
    """Run a query on load ``(zone, time, mw)`` and zone A's weather ``(time, temp, issued)``."""

    def run_query(name, load=(), weather=(), **extra_tables):
        lines = [
            ("a.csv", n, str(at(time)), zone, str(mw), *(received or [time]))
            for n, (zone, time, mw, *received) in enumerate(load, 2)
        ]
        observations = [
            (1, 2, time, temp, *[None] * 6, *(issued or [time]))
            for time, temp, *issued in weather
        ]
        tables = {
            "load_readings": (RAW_LOAD_SCHEMA, lines),
            "weather_observations": (OBSERVATION_SCHEMA, observations),
            "zone_coords": (
                "zone string, coords string",
                [("A", "[1, 2]"), ("B", "[3, 4]")],
            ),
        }
        for table, (schema, rows) in (tables | extra_tables).items():
            pq.write_table(
                make_arrow_table(schema, rows), tmp_path / f"{table}.parquet"
            )
        return collect_sorted_rows(QUERIES[name](awkward_spark, str(tmp_path)))

    return run_query


def approx_rows(rows):
    return [
        tuple(pytest.approx(v) if isinstance(v, float) else v for v in row)
        for row in rows
    ]


def day(zone, date, default_mw, **overrides):
    """Build 24 hourly readings; ``h17=9`` sets hour 17 to 9."""
    return [
        (zone, at(date, hour), overrides.get(f"h{hour}", default_mw))
        for hour in range(24)
    ]


def test_utc_series_handles_both_dst_transitions(run):
    times = [at("2025-03-09", h) for h in (1, 2, 3)]
    times += [at("2025-11-02", h) for h in (1, 1, 1, 2, 2)]
    actual = run("load_utc_series", [("A", time, n) for n, time in enumerate(times)])
    assert [row[1::2] for row in actual] == [
        ("2025-03-09 06:00:00", 0),
        ("2025-03-09 07:00:00", 2),
        ("2025-11-02 05:00:00", 3),
        ("2025-11-02 06:00:00", 4),
        ("2025-11-02 07:00:00", 6),
    ]


def test_interpolates_weather_gaps_up_to_six_hours(run):
    weather = [
        (at("2025-11-01", h), temp) for h, temp in ((0, 0), (3, 99), (7, 14), (15, 30))
    ]
    filled = [(str(at("2025-11-01", h)), 2.0 * h, 0 < h < 7) for h in range(8)]
    expected = [("A", *row) for row in (*filled, ("2025-11-01 15:00:00", 30.0, False))]
    assert run("fill_weather_gaps", weather=weather) == approx_rows(expected)


def test_fills_load_gaps_up_to_48_hours(run):
    load = [
        ("A", at("2025-10-06", hour), mw) for hour, mw in ((0, 10), (49, 20), (99, 40))
    ]
    actual = run("fill_load_gaps", load + day("B", "2025-10-06", 100))
    overrides = {
        0: (10, 0),
        49: (20, 0),
        99: (40, 0),
        24: (10, 2),
        48: (10, 2),
        1: (20, 2),
    }
    overrides |= {25: (20, 2), 3: (40, 2), 27: (40, 2)}
    assert [row[1:] for row in actual if row[0] == "A"] == [
        (str(at("2025-10-06", hour)), *overrides.get(hour, (100, 3)))
        for hour in (*range(50), 99)
    ]


def test_rolling_origin_backtest_trains_only_on_earlier_days(run):
    load = [("A", "2025-10-06", 10), ("A", "2025-10-07", 30), ("B", "2025-10-07", 110)]
    load += [
        ("A", "2025-10-13", 13),
        ("A", "2025-10-13 00:30", 6),
        ("A", "2025-10-13 05:00", 1),
    ]
    assert run(
        "backtest_rolling_origin", [*load, ("C", "2025-10-13", 0)]
    ) == approx_rows(
        [
            ("2025-10-07", 2, 1, 20.0, 20.0),
            ("2025-10-07", 3, 1, 100.0, 100.0),
            ("2025-10-13", 1, 2, 3.5, math.sqrt(12.5)),
            ("2025-10-13", 3, 1, 50.0, 50.0),
        ]
    )


def test_peak_hours_break_ties_by_earliest_hour_and_do_not_wrap_at_midnight(run):
    load = day("A", "2025-10-27", 1, h0=5, h9=5) + day(
        "A", "2025-11-03", 1, h1=8, h20=8
    )
    load += day("A", "2025-11-04", 1, h23=9) + day("A", "2025-11-05", 1)[1:]
    assert run("backtest_peak_hours", load) == [
        ("A", "2025-11-03", 1, 8, 0, 5, True),
        ("A", "2025-11-04", 23, 9, 0, 5, False),
    ]


def test_selects_history_length_with_lowest_error_and_breaks_ties(run):
    load = [
        ("A", at("2025-09-29", WEEK_HOURS * n), mw)
        for n, mw in enumerate((100, 10, 20, 30, 40, 27))
    ]
    load += [("A", "2025-11-04", 1), ("B", "2025-10-27", 5), ("B", "2025-11-03", 7)]
    assert run("choose_history_length", load) == [
        ("A", 1, 13, 2, 13, "last4"),
        ("B", 1, 2, 2, 2, "all"),
    ]


def test_prediction_interval_requires_ten_residuals(run):
    load = day("A", "2025-10-08", 10) + [
        ("A", at("2025-10-15", h), 11 + h) for h in range(5)
    ]
    load += [
        ("B", at("2025-10-08", WEEK_HOURS * week + h), 10)
        for week in range(3)
        for h in range(3)
    ]
    actual = {row[:2]: row[2:] for row in run("forecast_intervals", load)}
    # A's residuals are -5 to -1 and 1 to 5; the first and ninth set the interval bounds.
    assert actual["A", "2025-11-12 03:00:00"] == pytest.approx((12, 7, 16))
    assert actual["A", "2025-11-12 23:00:00"] == pytest.approx((10, 5, 14))
    assert actual["B", "2025-11-12 00:00:00"] == (10, None, None)


def test_level_shift_skips_low_coverage_days_and_breaks_ties_by_earliest_change_point(
    run,
):
    def make_days(zone, levels, short_day_index=None):
        full_days = (
            day(zone, at("2025-10-01", 24 * n), level) for n, level in enumerate(levels)
        )
        return [
            row
            for n, rows in enumerate(full_days)
            for row in rows[: 19 if n == short_day_index else 20]
        ]

    load = (
        make_days("A", [10] * 8 + [30] * 9, short_day_index=8)
        + make_days("B", [5] * 16)
        + make_days("C", [1] * 13)
    )
    assert run("load_level_shifts", load) == [
        ("A", 16, "2025-10-10", 10, 30),
        ("B", 16, "2025-10-08", 5, 5),
    ]


def test_anomaly_score_uses_median_absolute_deviation(run):
    zone_mw = {"A": (10, 11, 13, 112), "B": (5, 5, 5, 500)}
    load = [
        (z, at("2025-10-06", WEEK_HOURS * n), mw)
        for z in zone_mw
        for n, mw in enumerate(zone_mw[z])
    ]
    # A's median is 12, and the median of its absolute residuals (2, 1, 1, 100) is 1.5.
    assert run("load_anomalies", load) == approx_rows(
        [("A", "2025-10-27 00:00:00", 112, 12, 100 / 1.5)]
    )


def test_coincident_peaks_select_top_five_days_and_break_ties_by_earliest_hour(run):
    load = [
        ("A", f"2025-07-0{n} 15:00", mw)
        for n, mw in enumerate((30, 40, 20, 10, 5, 5), 1)
    ]
    load += [("B", "2025-07-01 15:00", 10), ("A", "2025-07-02 18:00", 40)]
    load += [("A", "2025-07-03 15:30", 99), ("A", "2024-01-01", 0)]
    assert run("coincident_peaks", load) == [
        (2024, 1, "2024-01-01 00:00:00", 0, "A", 0, None),
        (2025, 1, "2025-07-01 15:00:00", 40, "A", 30, 0.75),
        (2025, 1, "2025-07-01 15:00:00", 40, "B", 10, 0.25),
        *[
            (2025, n, f"2025-07-0{n} 15:00:00", mw, "A", mw, 1)
            for n, mw in ((2, 40), (3, 20), (4, 10), (5, 5))
        ],
    ]


def test_year_over_year_growth_compares_only_readings_364_days_apart(run):
    load = [("A", "2024-10-07", 10), ("A", "2025-10-06", 15), ("A", "2025-10-07", 100)]
    load += [("B", "2024-10-07", 0), ("B", "2025-10-06", 5)]
    assert run("energy_year_over_year", load) == [
        (None, 2024, 10, 2, 10, 0, None),
        (None, 2025, 10, 3, 120, 2, 2),
        ("A", 2024, 10, 1, 10, 0, None),
        ("A", 2025, 10, 2, 115, 1, 1.5),
        ("B", 2024, 10, 1, 0, 0, None),
        ("B", 2025, 10, 1, 5, 1, None),
    ]


def make_winter_weeks(*weeks):
    """Build zone A's load and weather for weeks ``(start, temp, mw)``; UTC is five hours ahead."""
    hours = [
        (at(start, hour), temp, mw)
        for start, temp, mw in weeks
        for hour in range(WEEK_HOURS)
    ]
    return [("A", time, mw) for time, _, mw in hours], [
        (at(t, 5), temp) for t, temp, _ in hours
    ]


def test_returns_status_for_every_weather_request(run):
    schema = (
        "request_id bigint, kind string, zone string, start_date string, end_date string, "
        "renew_year int, renew_month int"
    )
    requests = [
        (1, "download", "A", None, "2025-11-01"),
        (2, "renew", "A"),
        (3, "renew", "nowhere", None, None, 2025, 13),
        (4, "renew", "a"),
        (5, "renew", "B"),
        (6, "download", "A", "2025-11-02", "2025-10-01"),
    ]
    times = [
        "2025-10-30 23:00",
        "2025-10-31",
        *["2025-11-01"] * 2,
        "2025-11-02",
        "2025-12-01",
    ]
    load = [("A", "2025-10-31 12:00", 1)]
    weather = [(time, 1) for time in times]
    assert run(
        "weather_request_extracts", load, weather, weather_requests=(schema, requests)
    ) == [
        (1, "ok", 3, "2025-10-31 00:00:00", "2025-11-01 00:00:00"),
        (2, "ok", 3, "2025-11-01 00:00:00", "2025-11-02 00:00:00"),
        (3, "invalid", 0, None, None),
        (4, "unknown_zone", 0, None, None),
        (5, "no_data", 0, None, None),
        (6, "no_data", 0, None, None),
    ]


def test_alerts_on_each_line_deviating_over_thirty_percent_including_duplicates(run):
    load = [
        ("A", "2025-10-27", 100),
        *(("A", "2025-11-03", mw) for mw in (129, 131, 131, 69)),
    ]
    load += [("B", "2025-11-04", 0), ("A", "2025-11-03 01:00", 999)]
    assert [row[1:3] + row[4:] for row in run("stream_forecast_alerts", load)] == [
        (4, "A", 131, 100, 1),
        (5, "A", 131, 100, 1),
        (6, "A", 69, 100, 1),
        (7, "B", 0, 100, 3),
    ]


def test_coverage_returns_only_zero_grand_total_without_valid_lines(run):
    assert run("approx_monthly_coverage", [("A", "2025-10-27", "x")]) == [
        (None, None, 0, 0, 0)
    ]


def test_served_forecast_uses_old_load_until_day_after_correction(run):
    correction = ("A", "2025-10-06", 50, "2025-10-09 23:59")
    requests = [(n, f"2025-10-{n:02} 12:00", "2025-11-03", "A") for n in (6, 9, 10)]
    load = [correction, *day("A", "2025-10-06", 10), ("A", "2025-11-03", 70)]
    request_table = (FORECAST_REQUEST_SCHEMA, requests)
    actual = run("audit_served_forecasts", load, forecast_requests=request_table)
    assert [row[4:] for row in actual if row[3] == "2025-11-03 00:00:00"] == [
        (None, None, 60, 70),
        (10, 1, 60, 70),
        (50, 1, 60, 70),
    ]


def test_imputes_missing_hour_as_mean_of_scaled_donors_with_nonzero_load(run):
    def make_week(zone, default_mw, midnight_mw):
        days = (
            day(zone, at("2025-10-06", 24 * n), default_mw, h0=midnight_mw)
            for n in range(7)
        )
        return [row for rows in days for row in rows]

    load = (
        make_week("B", 100, 50)
        + make_week("C", 1, 2)
        + make_week("D", 0, 9)
        + day("E", "2025-10-06", 10)
    )
    load += day("A", "2025-10-06", 10)[1:] + day("Z", "2025-10-06", 0)[1:]
    actual = [row for row in run("forecast_from_donors", load) if row[2] == 3]
    assert [(zone, *rest) for zone, _, _, *rest in actual] == approx_rows(
        [("A", ["B", "C"], 12.5), ("Z", [], (7 * (50 + 2 + 9) + 10) / 22)]
    )

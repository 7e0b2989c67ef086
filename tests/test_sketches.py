"""Test that sketch estimates stay within their error bounds of the exact values."""

import numpy as np
import pandas as pd
import pytest

from tests.comparison import run_sql
from zonewatt.plans import backtesting, load_reports
from zonewatt.plans import shared_sql as sql


@pytest.fixture(params=["small_tables", "odd_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def select_rollup_group(pdf: pd.DataFrame, **keys) -> pd.DataFrame:
    """Return the rows in a rollup group, treating a null key as matching all values."""
    for name, value in keys.items():
        pdf = pdf if value is None else pdf[pdf[name] == value]
    return pdf


def assert_rank_is_close(values, estimate, pct, rank_error):
    n = len(values)
    assert values.min() - 1e-9 <= estimate <= values.max() + 1e-9
    assert np.sum(values < estimate - 1e-12) <= (pct / 100 + rank_error) * n + 1
    assert np.sum(values <= estimate + 1e-12) >= (pct / 100 - rank_error) * n - 1


def test_approx_load_quantiles_at_every_rollup_level(spark, tables):
    readings = run_sql(
        f"WITH {sql.LOAD} SELECT zone, year, load_mw FROM readings", tables
    )
    readings = readings.to_pandas()
    estimates = load_reports.approx_load_quantiles(spark, tables).collect()
    n_groups = (
        readings.groupby(["zone", "year"]).ngroups + readings["zone"].nunique() + 1
    )
    assert len(estimates) == 4 * n_groups
    for zone, year, pct, n_readings, load_mw in estimates:
        values = select_rollup_group(readings, zone=zone, year=year)["load_mw"]
        assert n_readings == len(values)
        assert_rank_is_close(values, load_mw, pct, 0.02)


def test_approx_error_quantiles_per_hour(spark, tables):
    query = f"WITH {sql.HOLDOUT} SELECT hour, abs(error / load_mw) AS e FROM scored"
    errors = run_sql(f"{query} WHERE load_mw <> 0", tables).to_pandas()
    estimates = backtesting.approx_error_quantiles(spark, tables).collect()
    assert len(estimates) == 24 * 3
    for hour, pct, n_readings, rel_error in estimates:
        values = select_rollup_group(errors, hour=hour)["e"]
        assert n_readings == len(values)
        assert_rank_is_close(values, rel_error, pct, 0.005)


def test_approx_distinct_counts_at_every_rollup_level(spark, tables):
    columns = "zone, timestamp, year(timestamp) AS year, month(timestamp) AS month"
    lines = run_sql(f"WITH {sql.LOAD} SELECT {columns} FROM lines", tables).to_pandas()
    estimates = load_reports.approx_monthly_coverage(spark, tables).collect()
    assert (
        len(estimates)
        == lines.groupby(["year", "month"]).ngroups + lines["year"].nunique() + 1
    )
    for year, month, n_lines, n_zones, n_readings in estimates:
        group = select_rollup_group(lines, year=year, month=month)
        assert n_lines == len(group)
        for estimate, keys in (
            (n_zones, ["zone"]),
            (n_readings, ["zone", "timestamp"]),
        ):
            exact = len(group.drop_duplicates(keys))
            assert abs(estimate - exact) <= max(0.05 * exact, 2)

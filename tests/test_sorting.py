"""Tests for sorting DataFrames with measure columns."""

import math

from tests.builders import make_df
from tests.shuffles import get_shuffle_columns
from zonewatt.operators.ranking import sort_with_salting


def test_sort_shuffles_measures_in_compact_lossless_encoding(spark):
    tenths = [0.0, 0.3, -12.6, 1024.2, 3276.7, -3276.7]
    edge_cases = [
        -0.0,
        0.1 + 0.2,
        0.25,
        3276.8,
        5e-324,
        1.7e308,
        -math.inf,
        math.nan,
        None,
    ]
    values = [*tenths, *edge_cases]
    df = make_df(spark, "n int, temp double", list(enumerate(values))[::-1])
    sorted_df = sort_with_salting(df, ["n"])
    assert ["_tenths" in columns for columns in get_shuffle_columns(sorted_df)] == [
        True
    ]
    assert sorted_df.dtypes == df.dtypes
    assert [repr(row.temp) for row in sorted_df.collect()] == list(map(repr, values))

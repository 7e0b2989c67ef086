"""Tests for handling additional timestamp formats without redundant parsing."""

from pyspark.sql.functions import col

from tests.builders import make_df
from tests.comparison import collect_sorted_rows
from zonewatt.functions.numbers import null_if_out_of_range
from zonewatt.functions.times import may_match_format, parse_timestamp


def test_format_prefilter_requires_matching_separators(spark):
    times = [
        "10/20/2025 0:00",
        "2025-10-20 00:00",
        "2025/10/20 00:00:00",
        "20 Oct 2025",
    ]
    df = make_df(spark, "text string", zip(times))
    text_col = col("text")
    assert collect_sorted_rows(
        df.filter(may_match_format(text_col, "M/d/yyyy H:mm"))
    ) == [(times[0],)]
    assert collect_sorted_rows(
        df.filter(may_match_format(text_col, "yyyy-MM-dd HH:mm"))
    ) == [(times[1],)]
    assert df.filter(may_match_format(text_col, "d MMM yyyy")).count() == len(times)


def test_timestamp_is_parsed_once_per_format(spark, capsys):
    spark.range(1).select(
        parse_timestamp(col("id").cast("string"), ["M/d"]).alias("t")
    ).explain()
    assert capsys.readouterr().out.count("M/d X") == 1


def test_range_bounds_are_inclusive(spark):
    rows = spark.range(-4, 5).select(null_if_out_of_range(col("id"), -2, 1)).collect()
    assert [value for (value,) in rows] == [None, None, -2, -1, 0, 1, None, None, None]

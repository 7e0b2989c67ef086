"""Test the shuffle volume of identifying dropped load lines."""

from tests.builders import at, make_raw_load_df
from tests.comparison import collect_sorted_rows
from tests.shuffles import count_shuffled_rows
from zonewatt.operators.load_audit import dropped_lines


def test_lines_are_shuffled_once(awkward_spark):
    lines = [(str(at("2025-01-01", n)), "A", "1") for n in range(1_000)]
    raw_df = make_raw_load_df(
        awkward_spark, "a.csv", *lines, (lines[0][0], " a", "2"), (lines[1][0], "A")
    )

    def check_dropped_lines():
        dropped = collect_sorted_rows(
            dropped_lines(raw_df), "line_no", "reason", "load_area"
        )
        assert dropped == [(1_002, "duplicate", " a"), (1_003, "bad_load", "A")]

    assert count_shuffled_rows(awkward_spark, check_dropped_lines) < 1.3 * len(lines)

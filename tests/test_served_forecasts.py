"""Tests for reconstructing served forecasts."""

from tests.builders import at, make_df
from tests.comparison import collect_sorted_rows
from tests.shuffles import count_shuffled_rows
from zonewatt.operators.served_forecasts import audit_served_forecasts
from zonewatt.schemas import FORECAST_REQUEST_SCHEMA, LINE_SCHEMA


def test_audit_shuffles_history_at_most_twice(spark):
    history = [
        ("A", at("2024-01-01", n), 10, "b.csv", n, "2025-10-01") for n in range(10_080)
    ]
    correction = ("A", "2024-01-01", 70, "a.csv", 1, "2025-11-05")
    lines_df = make_df(
        spark, LINE_SCHEMA, [*history, history[0], correction, correction]
    )
    requests_df = make_df(
        spark, FORECAST_REQUEST_SCHEMA, [(1, "2025-11-02", "2025-11-03", "A")]
    )

    def run_audit():
        actual = collect_sorted_rows(
            audit_served_forecasts(requests_df, lines_df), "served_mw", "current_mw"
        )
        assert actual == [(10, 10)] * 23 + [(10, 11)]

    assert count_shuffled_rows(spark, run_audit) < 2.2 * len(history)

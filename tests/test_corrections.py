"""Test the shuffle and write cost of upserting a batch of corrections."""

from tests.builders import at, make_df
from tests.shuffles import count_shuffled_rows
from zonewatt.jobs.ingest import CorrectedLoadTable
from zonewatt.schemas import LINE_SCHEMA


def test_upsert_shuffles_once_and_rewrites_only_affected_readings(
    awkward_spark, tmp_path
):
    lines = [
        ("A", at("2025-11-01", n / 2), 1, "a.csv", n, "2025-12-01")
        for n in range(1_000)
    ]
    table = CorrectedLoadTable(awkward_spark, str(tmp_path))
    history = make_df(awkward_spark, LINE_SCHEMA, lines)
    assert count_shuffled_rows(
        awkward_spark, lambda: table.upsert(history)
    ) < 1.3 * len(lines)

    time = at("2025-11-02 01:30")
    table.upsert(
        make_df(awkward_spark, LINE_SCHEMA, [("A", time, 2, "b.csv", 1, "2025-12-02")])
    )
    [row] = table.corrected.read_versions(table.corrected.versions()[1:]).collect()
    assert (row.timestamp, row.load_mw, row.n_lines, row.corrected) == (
        time,
        2,
        2,
        True,
    )

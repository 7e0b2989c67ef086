"""Test the nearest-neighbour search for donor zones."""

import numpy as np
import pytest

from tests.builders import make_df
from zonewatt.learning import donors


def test_skewed_pivot_split_into_groups_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(donors, "ZONES_PER_GROUP", 7)
    rng = np.random.default_rng(0)
    donor_profiles = rng.uniform(1, 9, (40, 24))
    zone_profiles = rng.uniform(1, 9, (23, 24))
    donor_profiles[0] = 0
    zone_rows = [
        (f"Z{n}", [*zone_profiles[n, : n + 1], *[None] * (23 - n)], 0, 0)
        for n in range(23)
    ]
    donor_rows = [
        (f"D{n:02}", list(means), 0) for n, means in enumerate(donor_profiles)
    ]
    actual = donors._find_nearest_donors(
        make_df(
            spark, "zone string, usual array<double>, rank int, pivot bigint", zone_rows
        ),
        make_df(
            spark, "donor string, offered array<double>, pivot bigint", donor_rows[::-1]
        ),
        k=3,
    ).collect()
    for n in range(23):
        target, candidates = zone_profiles[n, : n + 1], donor_profiles[1:, : n + 1]
        diffs = target / target.sum() - candidates / candidates.sum(
            axis=1, keepdims=True
        )
        nearest = np.linalg.norm(diffs, axis=1).argsort(kind="stable")[:3]
        expected_scales = {
            f"D{idx + 1:02}": target.sum() / candidates[idx].sum() for idx in nearest
        }
        assert {
            row.donor: row.scale for row in actual if row.zone == f"Z{n}"
        } == pytest.approx(expected_scales)

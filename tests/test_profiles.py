"""Test robust profiles, smoothing and shape search against single-node reference implementations."""

import random
from collections import defaultdict

import numpy as np
import pytest

from tests.builders import LOAD_SCHEMA, make_arrow_table, at, make_df
from tests.comparison import assert_same_table, run_sql
from zonewatt.errors import InaccurateSearchError
from zonewatt.learning import neighbours
from zonewatt.learning.donors import forecast_from_donors
from zonewatt.learning.neighbours import nearest_shapes
from zonewatt.learning.robust_profile import robust_profile
from zonewatt.learning.shapes import cluster_shapes
from zonewatt.operators.baseline import Baseline
from zonewatt.plans import learning
from zonewatt.plans import shared_sql as sql
from zonewatt.plans.tables import FORECAST_DATE
from zonewatt.schemas import MODEL_SCHEMA

SHAPE_SCHEMA = "zone string, shape array<double>"


def clean_readings(data_dir):
    table = run_sql(f"WITH {sql.LOAD} FROM clean ORDER BY timestamp", data_dir)
    return [tuple(row.values()) for row in table.to_pylist()]


def reference_robust_profile(readings):
    cells_by_zone = defaultdict(lambda: defaultdict(list))
    for zone, time, load in sorted(readings):
        cells_by_zone[zone][time.weekday(), time.hour].append(load)
    rows = []
    for zone, cells in cells_by_zone.items():
        initial_counts = {slot: len(loads) for slot, loads in cells.items()}
        for _ in range(10):
            residuals_by_slot = {
                slot: np.abs(np.subtract(v, np.mean(v))) for slot, v in cells.items()
            }
            threshold = (
                4
                * np.sqrt(
                    np.mean(np.concatenate(list(residuals_by_slot.values())) ** 2)
                )
                + 1e-6
            )
            for slot, residuals in residuals_by_slot.items():
                if len(residuals) >= 3 and residuals.max() > threshold:
                    del cells[slot][np.argmax(residuals >= residuals.max() - 1e-6)]
        rows += [
            (zone, *s, np.mean(v), len(v), initial_counts[s] - len(v))
            for s, v in cells.items()
        ]
    return make_arrow_table(f"{MODEL_SCHEMA}, n_kept bigint, n_dropped bigint", rows)


def test_robust_profile_matches_reference_and_loads_as_baseline(spark, small_tables):
    model_df = learning.train_robust_baseline(spark, small_tables)
    assert_same_table(
        model_df.toArrow(), reference_robust_profile(clean_readings(small_tables))
    )
    Baseline.from_cells(model_df).require_all_hours()


def test_robust_profile_with_many_tied_and_nearly_tied_spikes(spark):
    rng = random.Random(8)
    spikes = {
        "ladder": [10.0**power for power in range(2, 15)],
        "equal": [900.0] * 14,
        "nearly equal": [900 + n * 5e-8 for n in range(14)],
        "both sides": [900.0, -900.0] * 7,
        "none": [],
    }
    readings = []
    for zone, values in spikes.items():
        loads = values + [0.0] * 400
        rng.shuffle(loads)
        readings += [
            (zone, at("2015-01-05", 168 * week), mw) for week, mw in enumerate(loads)
        ]
        readings += [
            (zone, at("2015-01-06", 168 * week), mw) for week, mw in enumerate([1, 500])
        ]
    actual = robust_profile(make_df(spark, LOAD_SCHEMA, readings)).toArrow()
    assert max(actual["n_dropped"].to_pylist()) == 10
    assert_same_table(actual, reference_robust_profile(readings))


@pytest.mark.parametrize("tables", ["small_tables", "odd_tables"])
def test_blockwise_smoothing_matches_sequential_smoothing(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    levels, offsets = {}, defaultdict(float)
    for zone, time, load in clean_readings(data_dir):
        if time.minute == time.second == 0:
            error = load - levels.setdefault(zone, load) - offsets[zone, time.hour]
            levels[zone] += 0.05 * error
            offsets[zone, time.hour] += 0.2 * error
    expected = [
        (zone, at("2025-11-12", hour), level + offsets[zone, hour])
        for zone, level in levels.items()
        for hour in range(24)
    ]
    assert_same_table(
        learning.smoothed_forecast(spark, data_dir).toArrow(),
        make_arrow_table(
            "zone string, timestamp timestamp_ntz, pred_mw double", expected
        ),
    )


@pytest.fixture(scope="module")
def shapes(small_tables):
    statement = f"""
        WITH {sql.MODEL} SELECT zone, list(fallback_zone_hour ORDER BY hour) AS means
        FROM zone_hours WHERE zone IN (SELECT zone FROM clean GROUP BY ALL HAVING count(*) >= 168)
        GROUP BY ALL HAVING count(*) = 24 AND max(abs(fallback_zone_hour)) > 0"""
    rows = run_sql(statement, small_tables).to_pylist()
    return {
        row["zone"]: np.array(row["means"]) / np.abs(row["means"]).mean()
        for row in rows
    }


def test_nearest_neighbours_are_exact_for_small_inputs(spark, small_tables, shapes):
    expected = []
    for zone, shape in shapes.items():
        candidates = sorted(
            (np.linalg.norm(shape - s), z) for z, s in shapes.items() if z != zone
        )
        expected += [
            (zone, rank, z, d) for rank, (d, z) in enumerate(candidates[:5], 1)
        ]
    assert_same_table(
        learning.similar_zones(spark, small_tables).toArrow(),
        make_arrow_table(
            "zone string, neighbor_rank int, neighbor string, distance double", expected
        ),
    )


def test_approximate_neighbours_are_accurate_with_many_duplicate_shapes(spark):
    rng = np.random.default_rng(9)
    points = rng.normal(size=(1_800, 4)) @ rng.normal(size=(4, 24))
    points += rng.normal(scale=0.3, size=points.shape)
    points[:600] = points[0]
    shapes_df = make_df(
        spark, SHAPE_SCHEMA, [(str(n), point) for n, point in enumerate(points)]
    )
    result_pdf = nearest_shapes(shapes_df, leaf_size=120).toPandas()

    zone_ids = result_pdf["zone"].astype(int)
    neighbour_ids = result_pdf["neighbor"].astype(int)
    kth_distances = np.array(
        [np.sort(np.linalg.norm(points - point, axis=1))[5] for point in points]
    )
    assert (
        len(result_pdf.drop_duplicates(["zone", "neighbor"]))
        == len(result_pdf)
        == 5 * len(points)
    )
    assert (zone_ids != neighbour_ids).all()
    assert np.allclose(
        result_pdf["distance"],
        np.linalg.norm(points[zone_ids] - points[neighbour_ids], axis=1),
    )
    assert (
        np.mean(result_pdf["distance"] <= 1.05 * kth_distances[zone_ids] + 1e-9) >= 0.9
    )


@pytest.mark.parametrize("n_zones", [0, 1, 3])
def test_search_returns_all_pairs_with_fewer_zones_than_neighbours(spark, n_zones):
    shapes_df = make_df(spark, SHAPE_SCHEMA, [(str(n), [n, 1]) for n in range(n_zones)])
    assert nearest_shapes(shapes_df).count() == n_zones * (n_zones - 1)


def test_search_raises_when_accuracy_stalls_below_target(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "TARGET_SHARE", 1.1)
    monkeypatch.setattr(neighbours, "MAX_IDLE_PASSES", 1)
    with pytest.raises(InaccurateSearchError):
        nearest_shapes(make_df(spark, SHAPE_SCHEMA, [("A", [0, 1]), ("B", [1, 1])]))


def test_donor_forecast_is_scaled_mean_of_nearest_zones_on_observed_hours(spark):
    rng = np.random.default_rng(5)
    profiles = np.exp(rng.normal(size=(260, 3)) @ rng.normal(scale=0.2, size=(3, 24)))
    profiles[200:][rng.random((60, 24)) < 0.4] = np.nan
    zone_hours = [
        (zone, n) for zone in range(260) for n in range(168 if zone < 200 else 24)
    ]
    readings = [
        (str(zone), at("2025-10-06", n), profiles[zone, n % 24])
        for zone, n in zone_hours
    ]
    forecast_df = forecast_from_donors(
        make_df(spark, LOAD_SCHEMA, readings).dropna(), FORECAST_DATE
    )

    rows = forecast_df.where("tier = 3").collect()
    is_close = []
    assert len(rows) == np.isnan(profiles).sum()
    for row in rows:
        target = profiles[int(row.zone)]
        donors = [int(donor) for donor in row.donors]
        is_observed = ~np.isnan(target)
        scaled = (
            profiles[:200]
            * target[is_observed].mean()
            / profiles[:200, is_observed].mean(axis=1, keepdims=True)
        )
        distances = np.linalg.norm((scaled - target)[:, is_observed], axis=1)
        assert row.donors == sorted(set(row.donors)) and len(donors) == 5
        assert row.pred_mw == pytest.approx(scaled[donors, row.timestamp.hour].mean())
        is_close += list(distances[donors] <= 1.05 * np.sort(distances)[4])
    assert np.mean(is_close) >= 0.9


def test_clusters_are_compact_and_converged(spark, small_tables, shapes):
    result_pdf = learning.cluster_load_shapes(spark, small_tables).toPandas()
    points = np.stack(result_pdf["shape"])
    assert sorted(result_pdf["zone"]) == sorted(shapes)
    assert np.allclose(points, [shapes[zone] for zone in result_pdf["zone"]])
    centroids = np.array(
        [points[result_pdf["cluster"] == n].mean(axis=0) for n in range(5)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert np.allclose(result_pdf["distance"], distances.min(axis=1))
    assert (result_pdf["distance"] ** 2).sum() <= 0.35 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()


@pytest.mark.parametrize("n_zones", [0, 1, 3])
def test_fewer_zones_than_neighbours_or_clusters(spark, n_zones):
    shapes_df = make_df(
        spark, SHAPE_SCHEMA, [(str(n), [1.0] * 24) for n in range(n_zones)]
    )
    assert nearest_shapes(shapes_df).count() == n_zones * (n_zones - 1)
    clusters = [row.cluster for row in cluster_shapes(shapes_df).collect()]
    assert len(clusters) == n_zones and len(set(clusters)) <= 1

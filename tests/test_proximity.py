"""Test grid-based spatial searches against brute-force results on dense and sparse points."""

import random

import numpy as np
import pytest

from tests.builders import make_df
from tests.comparison import collect_sorted_rows
from zonewatt.operators import proximity
from zonewatt.operators.components import connected_components

ZONE_SCHEMA = "zone string, lat double, lon double"


def generate_random_points(rng, lat, lon, degrees, count):
    return [
        (
            min(lat + rng.uniform(-degrees, degrees), 90),
            (lon + rng.uniform(-degrees, degrees) + 180) % 360 - 180,
        )
        for _ in range(count)
    ]


def haversine_km(origins, targets):
    a = np.radians(origins)[:, None]
    b = np.radians(targets)[None]
    hav_deltas = np.sin((b - a) / 2) ** 2
    hav_angle = (
        hav_deltas[..., 0] + np.cos(a[..., 0]) * np.cos(b[..., 0]) * hav_deltas[..., 1]
    )
    return 2 * 6371 * np.arcsin(np.sqrt(hav_angle))


def make_zones_df(spark, points):
    return make_df(
        spark, ZONE_SCHEMA, [(f"{n:04}", *point) for n, point in enumerate(points)]
    )


def test_nearest_points_in_dense_and_sparse_areas(spark):
    rng = random.Random(5)
    centres = [(40, -80), (0, 180), (89.9, 10)]
    observed = sorted(
        {
            p
            for centre in centres
            for p in generate_random_points(rng, *centre, 0.05, 400)
        }
    )
    areas = [(*centre, degrees) for centre in centres for degrees in (0.05, 0.8)]
    origins = [
        point for area in areas for point in generate_random_points(rng, *area, 30)
    ]
    nearest_df = proximity.find_nearest_observed_points(
        make_zones_df(spark, origins),
        make_df(spark, "lat double, lon double", observed),
    )
    rows = collect_sorted_rows(nearest_df)
    assert len(rows) == len(origins)
    for (_, lat, lon, km), distances in zip(rows, haversine_km(origins, observed)):
        if distances.min() > 50:
            assert (lat, lon, km) == (None, None, None)
        else:
            assert (lat, lon) == observed[
                np.argmax(distances <= distances.min() + 1e-9)
            ]
            assert km == pytest.approx(distances.min(), abs=1e-8)


def test_weather_regions_for_dense_clusters_near_distance_threshold(spark, monkeypatch):
    monkeypatch.setattr(proximity, "MAX_CELL_POINTS", 8)
    rng = random.Random(6)
    points = generate_random_points(rng, 0, 180, 0.2, 150)
    for lat, gap in ((10, 0.0378), (11, 0.0389)):
        offsets = [n * 0.0002 for n in range(100)]
        points += [
            (lat + offset + shift, 20 + offset)
            for offset in offsets
            for shift in (0, gap)
        ]
    points += points[:5]

    adjacency = haversine_km(points, points) <= 3
    labels = np.arange(len(points))
    for _ in points:
        labels = np.where(adjacency, labels, len(points)).min(axis=1)
    members = [np.flatnonzero(labels == region) for region in labels]
    assert {100, 200} <= {len(group) for group in members}
    assert collect_sorted_rows(
        proximity.cluster_weather_regions(make_zones_df(spark, points))
    ) == [
        (f"{n:04}", f"{group[0]:04}", len(group), len({points[m] for m in group}))
        for n, group in enumerate(members)
    ]


def test_connected_components_of_path_and_star_graphs(spark):
    edges = (
        [(n, n + 1) for n in range(200)]
        + [(500, n) for n in range(501, 900)]
        + [(999, 999)]
    )
    components_df = connected_components(make_df(spark, "a bigint, b bigint", edges))
    assert collect_sorted_rows(components_df.groupBy("component").count(), "count") == [
        (1,),
        (201,),
        (400,),
    ]

"""Density clusters against a comparison of all trips, on rows made up for the test."""

from __future__ import annotations

import random

import numpy as np
import pytest

from zonecast.plans import density


def brute_force(trips, reach, per_mille):
    ids = np.array([t[0] for t in trips])
    lat, lon = (np.array([t[i] for t in trips]) for i in (1, 2))
    near = np.sqrt((lat[:, None] - lat) ** 2 + (lon[:, None] - lon) ** 2) <= reach
    core = near.sum(axis=1) * 1000 >= per_mille * len(trips)
    cluster = np.where(core, ids, ids.max() + 1)
    while True:
        least = np.where(near & core, cluster, ids.max() + 1).min(axis=1)
        if (least[core] == cluster[core]).all():
            break
        cluster[core] = least[core]
    return sorted((int(i), bool(c), int(k) if k <= ids.max() else None) for i, c, k in zip(ids, core, least, strict=True))


def clustered(spark, trips, reach, per_mille):
    frame = spark.createDataFrame(trips, "trip_id long, lat double, lon double")
    return sorted(map(tuple, density.density_clusters(frame, reach, per_mille).collect()))


@pytest.mark.parametrize("seed", [1, 2])
def test_clusters_equal_a_comparison_of_all_trips(spark, seed):
    rng = random.Random(seed)
    single = lambda x: float(np.float32(x))
    trips = [(single(rng.gauss(40.7, 0.01)), single(rng.gauss(-73.9, 0.01))) for _ in range(700)]
    # A thin chain, a crowd at one point, swapped and far points.
    trips += [(40.8 + i * 0.0011, -73.9 + rng.uniform(0, 0.0005)) for i in range(60) for _ in range(3)]
    trips += [(0.0, 0.0)] * 300 + [(-73.9, 40.7)] * 5 + [(900.0, -900.0)]
    ids = rng.sample(range(10_000), len(trips))
    trips = [(i, *t) for i, t in zip(ids, trips, strict=True)]
    want = brute_force(trips, 0.005, 12)
    assert len({k for _, _, k in want}) > 3 and any(k is not None and not c for _, c, k in want)
    assert clustered(spark, trips, 0.005, 12) == want


def test_a_trip_that_is_not_core_links_no_clusters(spark):
    line = [0.0] * 6 + [0.8], [3.4] * 6 + [2.6]
    trips = [(20 + i, 0.0, x) for i, x in enumerate(line[0])] + [(10 + i, 0.0, x) for i, x in enumerate(line[1])]
    # The trip between both takes the smaller cluster; the last one is far from all.
    got = clustered(spark, [*trips, (1, 0.0, 1.7), (2, 0.0, 90.0)], 1.0, 437)
    assert got == [(1, False, 10), (2, False, None), *[(i, True, i // 10 * 10) for i in (*range(10, 17), *range(20, 27))]]


def test_few_points_are_compared_and_in_shares(spark, monkeypatch):
    rng = np.random.default_rng(3)
    places = np.float32(rng.normal((40.7, -73.9), 0.01, (6000, 2))).astype(float)
    trips = [(i, *map(float, place)) for i, place in enumerate(places)]
    compared, near_trips = [], density.near_trips

    def counted(asking, *rest):
        compared.append(asking.count())
        return near_trips(asking, *rest)

    monkeypatch.setattr(density, "near_trips", counted)
    monkeypatch.setattr(density, "MOST_POINTS", 1000)
    assert clustered(spark, trips, 0.005, 40) == brute_force(trips, 0.005, 40)
    assert 0 < compared[0] < len(trips) / 4


def test_no_trips(spark):
    assert clustered(spark, [], 0.005, 2) == []

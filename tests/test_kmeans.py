"""k-means zones: the worked five-point case, ties, empty zones and resumption."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from zonecast.functions import nearest_zone
from zonecast.operators import kmeans

# Five points on a line: lat 0, lon 0, 0, 4, 2, 10 (ids 1 to 5).
POINTS = [(1, 0.0, 0.0), (2, 0.0, 0.0), (3, 0.0, 4.0), (4, 0.0, 2.0), (5, 0.0, 10.0)]
EXPECTED = {
    0: ([0.0, 0.0, 4.0], [1, 1, 3, 1, 3]),
    1: ([2 / 3, 0.0, 7.0], [2, 2, 3, 1, 3]),
    2: ([2.0, 0.0, 7.0], [2, 2, 1, 1, 3]),
    3: ([3.0, 0.0, 10.0], [2, 2, 1, 1, 3]),
    5: ([3.0, 0.0, 10.0], [2, 2, 1, 1, 3]),
}


@pytest.fixture()
def points(spark):
    return spark.createDataFrame(POINTS, "trip_id bigint, lat double, lon double").repartition(3)


def labels(df, centroids):
    rows = kmeans.assign_zones(df, centroids).orderBy("trip_id").collect()
    return [r["zone"] for r in rows]


@pytest.mark.parametrize("rounds", sorted(EXPECTED))
def test_worked_case(points, rounds):
    seeds = kmeans.first_k_seeds(points, 3)
    assert [c[2] for c in seeds] == [0.0, 0.0, 4.0]
    fit = kmeans.fit_kmeans(points, seeds, rounds=rounds)
    lons, zones = EXPECTED[rounds]
    assert [c[2] for c in fit.centroids] == pytest.approx(lons, abs=1e-15)
    assert labels(points, fit.centroids) == zones
    assert sum(fit.n_points.values()) == 5


def test_native_and_arrow_labels_agree(points, spark):
    # Centroids placed so that several points sit at equal distances from two zones.
    cents = [(1, 0.0, 1.0), (2, 0.0, 3.0), (3, 0.0, 1.0), (4, 0.0, 6.0)]
    arrow = labels(points, cents)
    native = [r[0] for r in points.orderBy("trip_id").select(nearest_zone("lat", "lon", cents)).collect()]
    assert arrow == native
    assert arrow[3] == 1  # lon 2 is 1 from zone 1 and zone 2: the lower zone wins


def test_few_centroids_are_compared_and_the_nearest_is_found():
    draw = np.random.default_rng(3)
    places = np.concatenate([draw.normal([40.7, -73.9], 0.05, (76, 2)), [[0, 0], [0, 0], [-73.9, 40.7], [40.7, -73.9]]])
    points = np.concatenate([draw.normal([40.7, -73.9], 0.08, (5000, 2)), draw.uniform(-90, 90, (200, 2)), places, [[np.inf, 0]]])
    # Points half way between two centroids, as near to one as to the other.
    points = np.concatenate([points, (places[1:] + places[:-1]) / 2])
    found, squares = kmeans._nearest(*places.T)(*points.T)
    distances = np.sqrt(((points[:, None] - places) ** 2).sum(axis=2))
    assert found.tolist() == distances.argmin(axis=1).tolist()
    assert np.sqrt(squares).tolist() == distances.min(axis=1).tolist()
    lat, lon, count, _ = kmeans._zone_map(*np.unique(places, axis=0).T)
    cell = np.searchsorted(lat, points[:5000, 0], "right") * (len(lon) + 1) + np.searchsorted(lon, points[:5000, 1], "right")
    assert count[cell].mean() < 20


def test_rounds_read_packed_points(points):
    packed = kmeans.packed_points(points.union(points.selectExpr("trip_id", "null", "lon")))
    assert packed.count() <= 3
    seeds = kmeans.first_k_seeds(points, 3)
    assert kmeans.merged_partials(packed, seeds) == kmeans.merged_partials(points, seeds)


def test_fewer_points_than_k(points):
    seeds = kmeans.first_k_seeds(points, 80)
    assert len(seeds) == 5


def test_fixed_point_stops(points):
    seeds = kmeans.first_k_seeds(points, 3)
    fit = kmeans.fit_kmeans(points, seeds, rounds=30, until_fixed_point=True)
    assert fit.rounds_run == 4  # rounds 1-3 move centroids, round 4 changes nothing
    assert [c[2] for c in fit.centroids] == [3.0, 0.0, 10.0]


def test_history_objective_never_rises(points):
    seeds = kmeans.first_k_seeds(points, 3)
    fit = kmeans.fit_kmeans(points, seeds, rounds=5, track_history=True)
    objectives = [h[1] for h in fit.history]
    assert len(fit.history) == 6
    assert all(b <= a + 1e-12 for a, b in zip(objectives, objectives[1:]))
    assert fit.history[0][2] == 1  # zone 2 is empty at the seeds
    assert fit.history[1][3] == 2  # the two points at 0 move to zone 2 after round one


def test_resume_after_any_round(spark, points, scratch):
    seeds = kmeans.first_k_seeds(points, 3)
    whole = kmeans.fit_kmeans(points, seeds, rounds=6)
    for stop in (0, 1, 3, 6):
        store = kmeans.RoundStore(spark, f"{scratch}/fit_{stop}")
        part = kmeans.fit_kmeans(points, seeds, rounds=6, store=store, stop_after=stop)
        assert part.rounds_run == stop
        resumed = kmeans.fit_kmeans(points, seeds, rounds=6, store=store)
        assert resumed.centroids == whole.centroids
        assert resumed.n_points == whole.n_points


def test_result_does_not_depend_on_partitioning(spark, small_dir):
    from zonecast.operators.features import demand_features
    from zonecast.sources import read_table

    raw = read_table(spark, small_dir, "trip_records")
    fits = []
    for parts in (1, 7):
        trips = demand_features(raw, partitions=parts)
        fits.append(kmeans.fit_kmeans(trips, kmeans.first_k_seeds(trips, 80), rounds=3).centroids)
    assert fits[0] == fits[1]


def test_seed_random_is_stable(spark, points):
    a = kmeans.seed_random(points, 3, seed=42).collect()
    b = kmeans.seed_random(points.repartition(1).orderBy(F.desc("trip_id")), 3, seed=42).collect()
    assert [tuple(r) for r in a] == [tuple(r) for r in b]
    assert len({r["trip_id"] for r in a}) == 3


def test_convergence_report_shifts(spark, points):
    seeds = kmeans.first_k_seeds(points, 3)
    fit = kmeans.fit_kmeans(points, seeds, rounds=4, track_history=True)
    rows = kmeans.convergence_frame(spark, fit).orderBy("round").collect()
    assert [r["round"] for r in rows] == [1, 2, 3, 4]
    assert rows[0]["max_shift"] == pytest.approx(3.0)  # zone 3 moves from 4 to 7
    assert rows[3]["max_shift"] == 0.0 and rows[3]["mean_shift"] == 0.0


def test_attach_stored_assignments(spark, points):
    seeds = kmeans.first_k_seeds(points, 3)
    stored = kmeans.assign_zones(points, seeds).select("trip_id", "zone")
    joined = kmeans.attach_zones(points, stored).orderBy("trip_id").collect()
    assert [r["zone"] for r in joined] == EXPECTED[0][1]


def test_whole_cells_change_no_sum(spark):
    """Cells of a grid that lie within one zone count as a whole, with the sums of a pass over single points."""
    rng = np.random.default_rng(4)
    made_up = np.concatenate([rng.normal([40.7, -73.9], [0.05, 0.08], (20_000, 2)), np.zeros((50, 2)), [[900.0, -900.0]]])
    # Places on a lattice, so that many are as far from one centroid as from another.
    made_up = np.concatenate([made_up, rng.integers(0, 40, (20_000, 2)) / 128 + [40.5, -74.0]])
    places = spark.createDataFrame([tuple(map(float, p)) for p in made_up], "lat double, lon double")
    lines = kmeans.grid_lines(places)
    packed = kmeans.packed_points(places, lines).cache()
    lattice = [(i, 40.5 + (i % 5) / 16, -74.0 + (i // 5) / 16) for i in range(1, 26)]
    moved = [(z, lat + 0.01, lon) for z, lat, lon in lattice]
    assert (kmeans._whole_cells(*np.array(lattice).T[1:], lines) >= 0).sum() > 1000
    for centroids, previous in ((lattice, None), (moved, lattice), (lattice, moved)):
        single = kmeans.merged_partials(places, centroids, previous)
        whole = kmeans.merged_partials(packed, centroids, previous, lines)
        assert [(*r[:4], r[5]) for r in whole] == [(*r[:4], r[5]) for r in single]
        assert [r[4] for r in whole] == pytest.approx([r[4] for r in single], rel=1e-9)

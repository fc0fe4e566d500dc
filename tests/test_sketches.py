"""Approximate summaries checked against exact counts."""

from __future__ import annotations

from pyspark.sql import functions as F

from zonecast.operators import sketches
from zonecast.operators.features import demand_features
from zonecast.sources import read_table


def test_distinct_points_within_five_percent(spark, small_dir):
    trips = demand_features(read_table(spark, small_dir, "trip_records"))
    got = sketches.approx_distinct_points(trips).first()
    exact = trips.select("lon", "lat").distinct().count()
    assert abs(got["n_points_estimate"] - exact) <= 0.05 * exact
    assert got["n_trips"] == trips.count()


def test_heavy_points_match_brute_force(spark, small_dir):
    trips = demand_features(read_table(spark, small_dir, "trip_records")).repartition(7)
    n = trips.count()
    exact = {(r["lon"], r["lat"]): r["c"] for r in trips.groupBy("lon", "lat").agg(F.count(F.lit(1)).alias("c")).collect()}
    got = {(r["lon"], r["lat"]): r["est_trips"] for r in sketches.heavy_points(trips, 0.01).collect()}
    must = {p for p, c in exact.items() if c >= 0.01 * n}
    assert must <= set(got)
    assert all(exact[p] >= 0.005 * n and abs(got[p] - exact[p]) <= 0.005 * n for p in got)


def test_heavy_points_skewed_made_up(spark):
    # Made-up points: one holds a third of all rows, a few hold 1-2 %, the rest are unique.
    rows = [(0.0, 0.0)] * 3000 + [(1.0, 1.0)] * 150 + [(2.0, 2.0)] * 95 + [(float(i), -1.0) for i in range(5755)]
    df = spark.createDataFrame(rows, "lon double, lat double").repartition(9)
    got = {(r["lon"], r["lat"]): r["est_trips"] for r in sketches.heavy_points(df, 0.01).collect()}
    assert got == {(0.0, 0.0): 3000, (1.0, 1.0): 150, (2.0, 2.0): 95}


def test_hours_quantiles_rank_error(spark, tiny_dir):
    from zonecast.plans.common import zone_model

    zoned = zone_model(spark, tiny_dir).zoned
    q = {r["zone"]: r for r in sketches.hours_quantiles(zoned).collect()}
    hours = {}
    for r in zoned.select("zone", "hours").collect():
        hours.setdefault(r["zone"], []).append(r["hours"])
    for z, values in hours.items():
        n = len(values)
        assert q[z]["n_trips"] == n
        for key, p in (("median_hours", 0.5), ("p90_hours", 0.9)):
            v = q[z][key]
            assert v in values
            below = sum(1 for h in values if h <= v)
            less = sum(1 for h in values if h < v)
            # The target rank lies within the returned value's tie group, give or take the error.
            assert less - (0.01 * n + 1) <= p * n <= below + 0.01 * n + 1

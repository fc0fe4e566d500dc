"""Recent demand and the growing demand model, on trips made up for the test."""

from __future__ import annotations

import datetime as dt
import random

from compare import canon, spark_rows
from pyspark.sql import functions as F

from zonecast.plans import live
from zonecast.sources import read_table

MIDNIGHT = dt.datetime(2025, 6, 2)


def test_recent_counts_equal_a_plain_count(spark):
    rng = random.Random(6)
    events = [(rng.randrange(3), rng.choice([3600, 7200, rng.randrange(20_000)])) for _ in range(3000)]
    asked = [(zone, at) for zone in range(4) for at in (0, 1, 3600, 3601, 7200, 7201, 10_800, 10_801, 30_000)] * 2
    frame = lambda rows: spark.createDataFrame(rows, "zone long, at long")
    got = live.recent_counts(frame(events).repartition(5), frame(asked)).collect()
    want = {(z, t, sum(e == z and t - 3600 <= at < t for e, at in events)) for z, t in asked}
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def _records(spark, trips):
    rows = [(i, str(MIDNIGHT + dt.timedelta(hours=h)), -73.9 - z, 40.7) for i, h, z in trips]
    return spark.createDataFrame(rows, "trip_id long, lpep_pickup_datetime string, pickup_longitude double, pickup_latitude double")


def test_versions_count_every_trip_once(spark, scratch):
    centroids = [(1, 40.7, -73.9), (2, 40.7, -74.9), (3, 40.7, -75.9)]
    deliveries = [
        [(1, 1, 0), (2, 30, 1), (2, 30, 1)],
        [],
        [(2, 30, 1), (3, 1, 1), (4, 50, 0)],
        [(1, 1, 0), (3, 1, 1)],
    ]
    for version, trips in enumerate(deliveries, start=1):
        live.add_delivery(_records(spark, trips), centroids, scratch, version)
    # A repeated run replaces its version.
    live.add_delivery(_records(spark, deliveries[2]), centroids, scratch, 3)
    found = {(r["version"], r["zone"], r["feature"], r["value"]): r["n"] for r in live.model_versions(spark, scratch).collect()}
    zones = {v: [found[v, z, "zone", ""] for z in (1, 2, 3)] for v in range(1, 5)}
    assert zones == {1: [1, 1, 0], 2: [1, 1, 0], 3: [2, 2, 0], 4: [2, 2, 0]}
    assert found[1, 2, "weekday", "Tuesday"] == 1 and found[3, 2, "weekday", "Monday"] == 1
    assert found[3, 2, "slot", "1"] == 1 and (1, 2, "slot", "1") not in found
    assert live.model_versions(spark, f"{scratch}/none").count() == 0


def test_deliveries_add_up_to_a_full_count(spark, tiny_dir, scratch):
    from zonecast.plans.common import zone_model
    from zonecast.plans.demand import model_table

    records = read_table(spark, tiny_dir, "trip_records")
    m = zone_model(spark, tiny_dir)
    third = F.pmod(F.xxhash64("trip_id"), F.lit(3))
    for version in (1, 2, 3):
        delivery = records.where((third == version - 1) | (third == 0))
        found = live.add_delivery(delivery, m.centroids, scratch, version)
    assert canon(spark_rows(found)[1]) == canon(spark_rows(model_table(m.counts, m.k))[1])

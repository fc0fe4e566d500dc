"""Rides under way, shared rides, hourly forecasts, surges and spread seeds, on rows made up for the test."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from compare import canon, spark_rows

from zonecast.operators import kmeans, seeding
from zonecast.plans import forecast, rides
from zonecast.streaming.feed import surge_alerts


def test_busiest_moments_equal_a_count_at_every_second(spark):
    rng = random.Random(3)
    spans = [(b, b + rng.choice([1, 40, 3600, 9000])) for b in (rng.choice([0, 3599, 3600, rng.randrange(15_000)]) for _ in range(300))]
    spans.append((90_000, 90_001))
    got = rides.busiest_moments(spark.createDataFrame(spans, "begin long, end long").repartition(4)).collect()
    want = {}
    for second in range(90_010):
        n = sum(b <= second < e for b, e in spans)
        hour = second // 3600 * 3600
        if n > want.get(hour, (0, 0))[0]:
            want[hour] = (n, second)
    assert {r["hour"]: (r["peak_trips"], r["peak_at"]) for r in got} == want and len(got) == len(want)
    assert rides.busiest_moments(spark.createDataFrame([], "begin long, end long")).count() == 0


def test_partners_equal_a_comparison_of_all_trips(spark):
    rng = random.Random(4)
    place = lambda side: rng.choice([0.0, side, rng.uniform(-0.05, 0.05)])
    trips = [(i, rng.randrange(4000), place(0.02), place(-0.02), place(0.04), place(0.01)) for i in range(500)]
    trips += [(500 + i, 0, 80.0, -170.0, 0.0, 0.0) for i in range(60)] + [(999, 5, -80.0, 1.0, 1.0, 1.0)]
    got = rides.count_partners(
        spark.createDataFrame(trips, "trip_id long, at long, lat double, lon double, to_lat double, to_lon double"), 600, 0.005, 0.01
    )
    near = lambda a, b, i, reach: math.sqrt((a[i] - b[i]) ** 2 + (a[i + 1] - b[i + 1]) ** 2) <= reach
    share = lambda a, b: a[0] != b[0] and abs(a[1] - b[1]) <= 600 and near(a, b, 2, 0.005) and near(a, b, 4, 0.01)
    assert sorted(map(tuple, got.collect())) == [(a[0], sum(share(a, b) for b in trips)) for a in sorted(trips)]


def _zoned_hours(spark, counts):
    rows = [(zone, hour) for (zone, hour), n in counts.items() for _ in range(n)]
    return spark.createDataFrame(rows, "zone long, hour long")


def test_forecast_knows_only_the_past_and_beats_last_week(spark):
    rng = random.Random(5)
    start = 3 * 168
    usual = lambda zone, hour: zone * (2 if hour % 24 < 12 else 6)
    counts = {(z, h): max(0, round(rng.gauss(usual(z, h), 3))) for z in (1, 2) for h in range(4 * 168)}
    got = forecast.seasonal_forecast(_zoned_hours(spark, counts), 3, 0, start).collect()
    assert len(got) == 3 * 168
    for r in got:
        hour = int((r["hour_start"] - dt.datetime(1970, 1, 1)).total_seconds()) // 3600
        assert r["n_trips"] == counts.get((r["zone"], hour), 0) and r["last_week"] == counts.get((r["zone"], hour - 168), 0)
        assert r["forecast"] == 0 if r["zone"] == 3 else r["forecast"] > 0
    error = forecast.forecast_errors(spark.createDataFrame(got)).first()
    plain = lambda c: sum((r[c] - r["n_trips"]) ** 2 for r in got) / len(got)
    assert error["forecast_error"] == pytest.approx(plain("forecast")) and error["last_week_error"] == pytest.approx(plain("last_week"))
    assert error["forecast_error"] < error["last_week_error"]
    changed = {k: n if k[1] < start else 1 for k, n in counts.items()}
    again = forecast.seasonal_forecast(_zoned_hours(spark, changed), 3, 0, start)
    pick = lambda rows: canon([(r["zone"], r["hour_start"], r["forecast"]) for r in rows])
    assert pick(again.collect()) == pick(got)
    nothing = forecast.seasonal_forecast(spark.createDataFrame([], "zone long, hour long"), 2, 0, start).collect()
    assert len(nothing) == 336 and {r["forecast"] for r in nothing} == {0.0}


def test_surges_need_seven_known_days(spark):
    at = lambda day, hour=8: dt.datetime(2025, 6, day, hour)
    rows = [(1, at(d), 2) for d in range(1, 10) if d != 5] + [(2, at(5), 1)]
    rows += [(1, at(10), 7), (2, at(10), 4), (3, at(10), 3), (2, at(7, 9), 50), (2, at(18), 90)]
    got = surge_alerts(spark.createDataFrame(rows, "zone long, hour_start timestamp_ntz, n_trips long"))
    # Usual are 12 / 7 for zone 1 and 1 / 7 for zone 2; the 7th and the 18th lack a full week before them.
    assert canon(spark_rows(got)[1]) == canon([(1, at(10), 7, 12 / 7), (2, at(10), 4, 1 / 7)])


def test_spread_seeds_are_different_points_and_end_tighter(spark):
    rng = random.Random(6)
    centres = [(rng.uniform(0, 1), rng.uniform(0, 1)) for _ in range(8)]
    # The first trips all lie in one place, and one far point holds a third of all.
    trips = [(i, 0.5, 0.5) for i in range(20)] + [(1000 + i, 40.0, 0.0) for i in range(400)]
    trips += [(2000 + i, *(c + rng.gauss(0, 0.01) for c in centres[i % 8])) for i in range(800)]
    df = spark.createDataFrame(trips, "trip_id long, lat double, lon double").persist()
    seeds = seeding.spread_seeds(df, 10, seed=1)
    assert len({s[1:] for s in seeds}) == 10 and set(seeds) <= set(trips)
    assert seeds == seeding.spread_seeds(df.repartition(7, "lon"), 10, seed=1)
    assert seeds != seeding.spread_seeds(df, 10, seed=2)

    def left(start):
        fit = kmeans.fit_kmeans(df, start, rounds=10, count_final=False)
        return sum(r[4] for r in kmeans.merged_partials(df, fit.centroids))

    assert left([(i, *s[1:]) for i, s in enumerate(seeds)]) < left(kmeans.first_k_seeds(df, 10))
    few = df.where("trip_id < 1010")
    assert {s[1:] for s in seeding.spread_seeds(few, 10)} == {(0.5, 0.5), (40.0, 0.0)}
    assert seeding.spread_seeds(df.limit(0), 10) == []

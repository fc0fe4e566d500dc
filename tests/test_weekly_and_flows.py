"""Weekly models, flows and label repair on small made-up trips, and fits that run every round."""

from __future__ import annotations

import os

import pytest

from zonecast.operators import kmeans
from zonecast.plans import demand, surcharge, weekly
from zonecast.sources import SURCHARGE_TRIPS, TRIP_RECORDS


def write(spark, folder, name, schema, rows):
    columns = schema.fieldNames()
    spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], schema).write.parquet(os.path.join(folder, f"{name}.parquet"))


@pytest.fixture()
def two_places(spark, scratch):
    """Mondays at 08:00: demand is in the south in the first week and in the north in the second."""
    rows = []
    for day, counts in (("02", (3, 1)), ("09", (1, 4))):
        for lat, n in zip((40.0, 41.0), counts, strict=True):
            for _ in range(n):
                rows.append(
                    {
                        "trip_id": len(rows) + 1,
                        "lpep_pickup_datetime": f"2025-06-{day} 08:00:00",
                        "lpep_dropoff_datetime": f"2025-06-{day} 10:30:00",
                        "pickup_latitude": lat,
                        "pickup_longitude": -73.0,
                        "dropoff_latitude": 41.0,
                        "dropoff_longitude": None if len(rows) == 0 else -73.0,
                    }
                )
    write(spark, scratch, "trip_records", TRIP_RECORDS, rows + [rows[0]])
    return scratch


def test_demand_moves_from_week_to_week(spark, two_places):
    rows = sorted(weekly.demand_shift_by_week(spark, two_places, k=4, rounds=5).collect())
    assert [(str(r["week_start"]), r["slot"], r["weekday"], r["n_trips"]) for r in rows] == [
        ("2025-06-02", 5, "Monday", 4),
        ("2025-06-09", 5, "Monday", 5),
    ]
    assert [(r["lat"], r["shift"]) for r in rows] == [(40.0, None), (41.0, 1.0)]


def test_backtest_uses_earlier_weeks(spark, two_places):
    (row,) = weekly.demand_weekly_backtest(spark, two_places, k=4, rounds=5).collect()
    # Earlier trips were mostly in the south, where one of five new trips starts.
    assert (str(row["week_start"]), row["n_train"], row["n_trips"], row["hit1_pct"]) == ("2025-06-09", 4, 5, 20.0)


def test_flows_and_balance_count_every_trip(spark, two_places):
    flows = demand.zone_trip_flows(spark, two_places, k=9, rounds=3).collect()
    assert sum(r["n_trips"] for r in flows) == 9
    assert sum(r["n_trips"] for r in flows if r["dropoff_zone"] is None) == 1
    balance = demand.zone_taxi_balance(spark, two_places, k=9, rounds=3).collect()
    assert (sum(r["n_pickups"] for r in balance), sum(r["n_dropoffs"] for r in balance)) == (9, 8)
    assert {r["slot"] for r in balance if r["n_dropoffs"]} == {6}


def test_labels_are_repaired_from_the_fare(spark, scratch):
    fare = {"fare_amount": 10.0, "extra": 0.5, "mta_tax": 0.5, "tip_amount": 0.0, "tolls_amount": 0.0}
    cases = [(0.3, 11.0), (0.5, 11.3), (None, 11.0), (None, 12.0), (0.5, None)]
    rows = [{"trip_id": i, "improvement_surcharge": s, "total_amount": t, **fare} for i, (s, t) in enumerate(cases)]
    write(spark, scratch, "surcharge_train_trips", SURCHARGE_TRIPS, rows)
    found = sorted(surcharge.repair_surcharge_labels(spark, scratch).collect())
    assert [(r["label"], r["repaired"]) for r in found] == [(0.3, False), (0.3, True), (0.0, True), (None, False), (0.5, False)]


def test_margin_gaps_cover_all_scored_trips(spark, tiny_dir):
    bins = surcharge.surcharge_margin_histogram(spark, tiny_dir).collect()
    scored = surcharge.score_surcharge(spark, tiny_dir)
    assert sum(r["n_rows"] for r in bins) == scored.count()
    assert sum(r["n_correct"] for r in bins) == scored.where("correct").count()


def test_fit_runs_all_rounds_and_ignores_partitions(spark):
    points = spark.createDataFrame([(i, 40 + i % 7 / 8, -73 - i % 5 / 8) for i in range(300)], "trip_id long, lat double, lon double")
    seeds = kmeans.first_k_seeds(points, 6)
    fits = [kmeans.fit_kmeans(points.repartition(n), seeds, rounds=12) for n in (1, 7, 40)]
    # The points settle long before the twelfth round.
    assert kmeans.fit_kmeans(points, seeds, rounds=12, until_fixed_point=True).rounds_run < 12
    assert {f.rounds_run for f in fits} == {12}
    assert fits[0].centroids == fits[1].centroids == fits[2].centroids

"""Jobs without expected SQL, checked by brute force, round trips or invariants."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from zonecast.operators.features import one_per_trip
from zonecast.plans import demand, feed, surcharge
from zonecast.sources import read_table
from zonecast.streaming import feed as streams


def test_row_ids_unique_and_pinned(spark, tiny_dir):
    ids = feed.with_row_id(spark, tiny_dir)
    n = read_table(spark, tiny_dir, "trip_records").count()
    assert ids.count() == n
    assert ids.where(F.col("row_id").isNull()).count() == 0
    assert ids.select("row_id").distinct().count() == n
    first = sorted(tuple(r) for r in ids.collect())
    assert sorted(tuple(r) for r in ids.repartition(3).collect()) == first


def test_gradient_descent_matches_numpy(spark, tiny_dir):
    got = surcharge.fit_gradient_descent(spark, tiny_dir).orderBy("round").collect()
    pdf = surcharge.binarize_surcharge(spark, tiny_dir).toPandas()
    x = np.column_stack([np.ones(len(pdf)), pdf["lon"], pdf["lat"], pdf["hours"]])
    y = pdf["target"].to_numpy()
    theta = np.array([3.0, 0.02, 0.02, 0.02])
    m = len(y)
    assert len(got) == 11
    for r in got:
        z = x @ theta
        loss = np.mean(np.maximum(z, 0) + np.log1p(np.exp(-np.abs(z))) - y * z)
        assert [r["intercept"], r["w_lon"], r["w_lat"], r["w_hours"]] == pytest.approx(list(theta), rel=1e-9)
        assert r["log_loss"] == pytest.approx(loss, rel=1e-9)
        grad = x.T @ (1 / (1 + np.exp(-z)) - y)
        theta = theta - (0.0001 / m) * grad


def test_write_demand_features_round_trip(spark, tiny_dir, scratch):
    path = os.path.join(scratch, "features")
    n_first = demand.write_demand_features(spark, tiny_dir, path).count()
    again = demand.write_demand_features(spark, tiny_dir, path)
    exp = feed.demand_features(spark, tiny_dir)
    assert again.count() == n_first == exp.count()
    assert again.exceptAll(exp).count() == 0
    assert any(d.startswith("weekday=") for d in os.listdir(path))


def test_sampled_fit_counts_every_trip(spark, tiny_dir):
    out = demand.sampled_fit_zones(spark, tiny_dir, fraction=0.5)
    trips = feed.demand_features(spark, tiny_dir).count()
    rows = out.collect()
    assert len(rows) == 80
    assert sum(r["n_points"] for r in rows) == trips


def test_train_then_score_uses_stored_fit(spark, tiny_dir):
    out = {r["surcharge_class"]: r for r in surcharge.train_then_score_surcharge(spark, tiny_dir).collect()}
    test = surcharge.surcharge_features(spark, tiny_dir, "surcharge_test_trips")
    n = test.count()
    assert sum(r["n_predicted"] for r in out.values()) <= n
    assert len({r["accuracy_pct"] for r in out.values()}) == 1
    for c, r in out.items():
        assert r["n_actual"] == test.where(F.col("label") == c).count()


def test_streaming_scoring_equals_batch(spark, tiny_dir, scratch):
    from zonecast.operators import logistic
    from zonecast.plans.surcharge import scored_rows
    from zonecast.operators.features import surcharge_features

    got = streams.streaming_surcharge_scoring(spark, tiny_dir, folder=os.path.join(scratch, "score"))
    again = streams.streaming_surcharge_scoring(spark, tiny_dir, folder=os.path.join(scratch, "score"))
    model = logistic.model_rows(logistic.named_model(read_table(spark, tiny_dir, "surcharge_weights"), "no_intercept_v1"))
    exp = scored_rows(surcharge_features(read_table(spark, tiny_dir, "trip_records")), model)
    assert got.count() == exp.count() == again.count()
    assert got.exceptAll(exp).count() == 0


def test_watermarked_hours_never_exceed_batch(spark, tiny_dir, scratch):
    got = {r["hour_start"]: r["n_trips"] for r in streams.streaming_hourly_pickups_watermark(spark, tiny_dir, folder=os.path.join(scratch, "wm")).collect()}
    full = {r["hour_start"]: r["n_trips"] for r in streams.streaming_hourly_pickups(spark, tiny_dir, folder=os.path.join(scratch, "hours")).collect()}
    assert got
    assert all(h in full and n <= full[h] for h, n in got.items())


def test_load_trip_records_partitions_every_trip(spark, tiny_dir, scratch):
    clean = feed.load_trip_records(spark, tiny_dir, os.path.join(scratch, "load"))
    quarantine = spark.read.parquet(os.path.join(scratch, "load", "quarantine"))
    ids = one_per_trip(read_table(spark, tiny_dir, "trip_records").select("trip_id")).count()
    assert clean.count() + quarantine.count() == ids
    assert clean.join(quarantine, "trip_id").count() == 0
    assert {r[0] for r in quarantine.select("reason").distinct().collect()} <= {"bad_pickup_time", "missing_coordinate"}

"""Surcharge models: scoring with given weights, loss, gradient and fitting."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from zonecast.operators import logistic
from zonecast.operators.logistic import ClassWeights
from zonecast.plans.surcharge import accuracy, scored_rows
from zonecast.sources import load_model, prediction_line, save_model

# Weights for classes 0.3, 0.0, -0.3 on (lon, lat, hours), no intercept.
MODEL = [
    ClassWeights(1, 0.3, 0.0, (-7.73013851557, -13.9339527707, 0.0232455380356)),
    ClassWeights(2, 0.0, 0.0, (8.27277654675, 14.9158760986, -0.0249594323763)),
    ClassWeights(3, -0.3, 0.0, (1.59030657926, 2.74938187234, -0.0633678342143)),
]
# (trip_id, label, lon, lat, hours, margins, predicted)
ROWS = [
    (1, 0.3, -73.95, 40.75, 12.5, (4.1257, -4.2619, -6.3580), 0.3),
    (2, 0.0, -73.75, 40.95, 0.0, (-0.4977, 0.6879, -4.6979), 0.0),
    (3, 0.0, 0.0, 0.0, 0.0, (0.0, 0.0, 0.0), 0.3),
    (4, -0.3, -73.85, 40.875, 12.5, (1.6110, -1.5701, -5.8553), 0.3),
]


@pytest.fixture()
def rows(spark):
    return spark.createDataFrame([r[:5] for r in ROWS], "trip_id bigint, label double, lon double, lat double, hours double")


def test_margins_and_prediction(rows):
    got = logistic.predict_class(logistic.with_margins(rows, MODEL), MODEL).orderBy("trip_id").collect()
    for r, exp in zip(got, ROWS):
        assert [round(r[f"margin_{i}"], 4) for i in (1, 2, 3)] == list(exp[5])
        assert r["predicted"] == exp[6]


def test_accuracy_and_lines(rows):
    scored = scored_rows(rows, MODEL)
    acc = accuracy(scored).first()
    assert (acc["n_rows"], acc["n_correct"], acc["accuracy_pct"]) == (4, 2, 50.0)
    line = scored.where("trip_id = 1").select(prediction_line("actual", "predicted")).first()[0]
    assert line == "[0.3, 0.3]"


def test_null_feature_gives_null_prediction(spark):
    df = spark.createDataFrame([(1, 0.3, None, 40.7, 10.0)], "trip_id bigint, label double, lon double, lat double, hours double")
    r = scored_rows(df, MODEL).first()
    assert r["predicted"] is None and r["correct"] is False


def test_earlier_class_wins_and_negative_class_reachable(rows):
    swapped = [ClassWeights(c.class_index, c.surcharge_class, 0.0, w.weights) for c, w in zip(MODEL, MODEL[::-1])]
    got = {r["trip_id"]: r["predicted"] for r in logistic.predict_class(rows, swapped).collect()}
    assert got[3] == 0.3  # all margins equal: the earliest class
    assert -0.3 in got.values()


def test_per_class_accuracy(rows):
    targets = logistic.class_targets(rows)
    right = []
    for i, c in enumerate(MODEL):
        ok = ((logistic.margin(c) >= 0) == (F.col(f"target_{i + 1}") == 1.0)).cast("double")
        right.append(targets.agg(F.avg(ok)).first()[0] * 100)
    assert right == [50.0, 100.0, 50.0]


def test_zero_weight_loss_and_gradient(rows):
    targets = logistic.class_targets(rows)
    agg = logistic.loss_and_gradient(targets, 0.0, (0.0, 0.0, 0.0), "target_1").first()
    assert agg["log_loss"] == pytest.approx(math.log(2))
    assert (agg["g_intercept"], agg["g_lon"], agg["g_lat"], agg["g_hours"]) == pytest.approx((1.0, -36.825, 20.5375, 0.0))


def test_gradient_matches_finite_differences(rows):
    targets = logistic.class_targets(rows)
    theta = (0.5, 0.01, -0.02, 0.1)
    agg = logistic.loss_and_gradient(targets, theta[0], theta[1:], "target_1").first()
    m = agg["n_rows"]
    grad = [agg["g_intercept"], agg["g_lon"], agg["g_lat"], agg["g_hours"]]
    eps = 1e-6
    for j in range(4):
        up = list(theta)
        dn = list(theta)
        up[j] += eps
        dn[j] -= eps
        lu = logistic.loss_and_gradient(targets, up[0], up[1:], "target_1").first()["log_loss"]
        ld = logistic.loss_and_gradient(targets, dn[0], dn[1:], "target_1").first()["log_loss"]
        assert (lu - ld) / (2 * eps) * m == pytest.approx(grad[j], rel=1e-4, abs=1e-6)


def test_loss_is_finite_for_huge_margins(spark):
    df = spark.createDataFrame([(1.0, 1000.0), (0.0, 1000.0), (1.0, -1000.0)], "y double, x double")
    got = [r[0] for r in df.select(logistic.logistic_loss(F.col("x"), "y")).collect()]
    assert got == [0.0, 1000.0, 1000.0]


def newton_min(x, y):
    w = np.zeros(x.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-(x @ w)))
        g = x.T @ (p - y) / len(y)
        h = (x.T * (p * (1 - p))) @ x / len(y)
        w -= np.linalg.solve(h, g)
    m = x @ w
    return float(np.mean(np.maximum(m, 0) + np.log1p(np.exp(-np.abs(m))) - y * m))


def test_fit_reaches_minimum_loss(spark, tiny_dir):
    from zonecast.plans.surcharge import surcharge_features

    feats = surcharge_features(spark, tiny_dir)
    fits = logistic.fit_one_vs_rest(feats)
    pdf = logistic.class_targets(feats).toPandas()
    x = pdf[["lon", "lat", "hours"]].to_numpy()
    for i, fit in enumerate(fits):
        best = newton_min(x, pdf[f"target_{i + 1}"].to_numpy())
        assert fit.log_loss == pytest.approx(best, rel=1e-4)
        assert fit.n_rows == len(pdf)


def test_model_round_trip(spark, scratch):
    model = logistic.model_frame(spark, MODEL)
    save_model(model, f"{scratch}/model")
    back = logistic.model_rows(load_model(spark, f"{scratch}/model"))
    assert back == MODEL

"""Naive Bayes demand scores, ties, empty zones and the holdout metric."""

from __future__ import annotations

from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from zonecast.operators import bayes
from zonecast.plans.common import ZoneModel
from zonecast.plans.evaluation import DemandEvaluation, _accuracy

# Training rows (zone, slot, weekday); zone 4 exists but has no trips.
TRAIN = [
    (1, 1, "Monday"), (1, 1, "Monday"), (1, 1, "Tuesday"), (1, 2, "Tuesday"),
    (2, 2, "Monday"), (2, 2, "Tuesday"),
    (3, 2, "Monday"), (3, 2, "Tuesday"),
]


@pytest.fixture()
def cube(spark):
    zoned = spark.createDataFrame(TRAIN, "zone bigint, slot int, weekday string")
    return bayes.demand_counts(zoned)


def scores_for(cube, slot, weekday, alpha):
    s = bayes.score_zones(cube, 4, alpha).where((F.col("slot") == slot) & (F.col("weekday") == weekday))
    return {r["zone"]: r["score"] for r in s.collect()}


@pytest.mark.parametrize(
    "slot, weekday, alpha, z1, z23, best",
    [
        (1, "Monday", 1.0, Fraction(1, 6), Fraction(1, 32), [1]),
        (2, "Tuesday", 1.0, Fraction(1, 12), Fraction(3, 32), [2, 3]),
        (2, "Tuesday", 5.0, Fraction(3, 28), Fraction(7, 96), [1]),
        (9, "Monday", 1.0, Fraction(1, 24), Fraction(1, 32), [1]),
    ],
)
def test_scores(cube, slot, weekday, alpha, z1, z23, best):
    # Slot 9 is never seen in training: it counts 0 and does not enlarge V.
    got = scores_for(cube, slot, weekday, alpha)
    assert got[1] == pytest.approx(float(z1), rel=1e-12)
    assert got[2] == pytest.approx(float(z23), rel=1e-12)
    assert got[3] == pytest.approx(float(z23), rel=1e-12)
    assert got[4] == 0.0
    ranked = bayes.best_zones(bayes.score_zones(cube, 4, alpha)).where(
        (F.col("slot") == slot) & (F.col("weekday") == weekday)
    ).first()
    assert list(ranked["best_zones"]) == best


def test_priors_and_likelihoods_sum_to_one(cube):
    priors = bayes.zone_priors(cube, 4).collect()
    assert sum(r["prior"] for r in priors) == pytest.approx(1.0)
    assert {r["zone"]: r["prior"] for r in priors}[4] == 0.0
    lik = bayes.smoothed_likelihoods(cube, 4, 5.0)
    sums = lik.groupBy("zone", "feature").agg(F.sum("likelihood").alias("s")).collect()
    assert len(sums) == 8
    assert all(r["s"] == pytest.approx(1.0) for r in sums)
    empty = lik.where("zone = 4").collect()
    assert all(r["likelihood"] == pytest.approx(0.5) for r in empty)


def test_top_zones_break_ties_by_zone(cube):
    top = bayes.top_zones(bayes.score_zones(cube, 4, 1.0)).where("slot = 2 AND weekday = 'Tuesday'").orderBy("rank").collect()
    assert [r["zone"] for r in top] == [2, 3, 1]
    assert [r["best"] for r in top] == [True, True, False]


def test_holdout_accuracy(spark, cube):
    # Holdout rows (true zone, slot, weekday); at alpha 1 the zone 3 row misses because only
    # the lowest tied zone counts.
    hold = spark.createDataFrame(
        [(1, 1, "Monday"), (2, 2, "Tuesday"), (2, 2, "Tuesday"), (3, 2, "Tuesday")],
        "zone bigint, slot int, weekday string",
    )
    ev = DemandEvaluation(ZoneModel(None, None, None, cube, 4), hold, None)
    acc = {r["alpha"]: r["accuracy_pct"] for r in _accuracy(ev, [1.0, 5.0]).collect()}
    assert acc == {1.0: pytest.approx(75.0), 5.0: pytest.approx(25.0)}


def test_alpha_must_be_positive(cube):
    with pytest.raises(ValueError):
        bayes.score_zones(cube, 4, 0.0)

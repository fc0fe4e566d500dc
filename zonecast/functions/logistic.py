"""Logistic-model expressions: margins, sigmoid, loss and class choice.

Model weights are small and fixed for a scoring run, so they enter plans as
literals; Catalyst folds them and scoring stays one codegen'd projection.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def linear_margin(intercept: float, weights: Sequence[float], features: Sequence[Column | str]) -> Column:
    """intercept + w1*x1 + w2*x2 + ..., summed left to right.

    The order of the additions is fixed so that margins are reproducible to
    the last bit wherever the same formula is evaluated.
    """
    if len(weights) != len(features):
        raise ValueError("one weight per feature is required")
    m = F.lit(float(intercept))
    for w, x in zip(weights, features):
        m = m + F.lit(float(w)) * _col(x)
    return m


def sigmoid(margin: Column) -> Column:
    """1 / (1 + e^-margin); exp overflows to infinity, giving 0, never an error."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


def logistic_loss(margin: Column, target: Column | str) -> Column:
    """ln(1 + e^m) - y*m, written as max(m, 0) + ln(1 + e^-|m|) - y*m.

    Equal to the binary cross-entropy of sigmoid(m) against y, without
    overflow or log(0) for any margin.
    """
    y = _col(target)
    return F.greatest(margin, F.lit(0.0)) + F.log1p(F.exp(-F.abs(margin))) - y * margin


def best_class(margins: Sequence[Column], classes: Sequence[float]) -> Column:
    """Class of the highest margin; the earliest class wins ties.

    Margins are compared directly: sigmoids round to 1.0 for large margins and
    would create ties that the margins do not have. A null margin (a null
    feature) gives a null class.
    """
    if len(margins) != len(classes) or not margins:
        raise ValueError("one margin per class is required")
    any_null = F.lit(False)
    for m in margins:
        any_null = any_null | m.isNull()
    expr = None
    for i, (m, c) in enumerate(zip(margins, classes)):
        # Class i wins when it beats every earlier class strictly and every
        # later class at least equally.
        cond = F.lit(True)
        for j, other in enumerate(margins):
            if j < i:
                cond = cond & (m > other)
            elif j > i:
                cond = cond & (m >= other)
        expr = F.when(cond, F.lit(float(c))) if expr is None else expr.when(cond, F.lit(float(c)))
    return F.when(~any_null, expr)

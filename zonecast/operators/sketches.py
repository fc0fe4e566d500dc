"""Approximate summaries of pickup points and hours that stay cheap at scale.

Pickup coordinates are nearly unique per trip, so an exact group-by on points
shuffles almost every row. These operators avoid that:

* distinct points: HyperLogLog++ (``approx_count_distinct``), a fixed-size
  sketch per task merged in one small aggregation;
* heavy pickup points: each task keeps a Misra-Gries summary of at most ``m``
  points, the summaries are merged, and only the few candidates that can
  reach the threshold (at most ``1 / share`` of them) are counted exactly in
  a second pass with a broadcast semi-join of a proven-small table;
* quantiles per zone: ``percentile_approx`` sketches, which combine map-side
  so a zone holding a large share of trips does not gather in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def approx_distinct_points(points: DataFrame, rsd: float = 0.01) -> DataFrame:
    """n_points_estimate (distinct (lon, lat) pairs, HLL++) and exact n_trips."""
    return points.agg(
        F.approx_count_distinct(F.struct("lon", "lat"), rsd).cast("bigint").alias("n_points_estimate"),
        F.count(F.lit(1)).cast("bigint").alias("n_trips"),
    )


def _local_summary(capacity: int):
    """Per-task Misra-Gries summary: at most ``capacity`` (lon, lat, c) rows, also while it is made."""

    def fn(frames):
        acc = None
        for pdf in frames:
            counts = pdf.groupby(["lon", "lat"], sort=False).size()
            acc = counts if acc is None else acc.add(counts, fill_value=0)
            if len(acc) > capacity:
                # Subtract the (capacity + 1)-th largest count and keep the positives.
                cut = acc.nlargest(capacity + 1).iloc[-1]
                acc = acc[acc > cut] - cut
        if acc is None or acc.empty:
            return
        out = acc.reset_index()
        out.columns = ["lon", "lat", "c"]
        yield out.astype({"c": "int64"})

    return fn


def heavy_points(points: DataFrame, min_share: float = 0.01, slack: float = 0.5) -> DataFrame:
    """Points holding at least ``min_share`` of all rows: lon, lat, est_trips.

    Every point with at least ``min_share * N`` rows is listed with its exact
    count, and no point below that. Candidates come from merged Misra-Gries
    summaries with capacity ``1 / (slack * min_share)``: any point above
    ``slack * min_share * N`` rows is guaranteed to survive the summaries, and
    at most ``capacity`` candidates are counted exactly.
    """
    total = points.count()
    if total == 0:
        return points.select("lon", "lat", F.lit(0).cast("bigint").alias("est_trips")).limit(0)
    capacity = int(math.ceil(1.0 / (slack * min_share)))
    schema = T.StructType(
        [T.StructField("lon", T.DoubleType()), T.StructField("lat", T.DoubleType()), T.StructField("c", T.LongType())]
    )
    summaries = points.select("lon", "lat").mapInPandas(_local_summary(capacity), schema)
    merged = summaries.groupBy("lon", "lat").agg(F.sum("c").alias("c"))
    # Merged summaries undercount by at most N / (capacity + 1); estimates sum
    # to at most N, so at most N / floor (about capacity) rows pass this floor.
    floor = min_share * total - total / (capacity + 1)
    candidates = merged.where(F.col("c") >= F.lit(float(max(floor, 1.0))))
    exact = points.join(F.broadcast(candidates.select("lon", "lat")), ["lon", "lat"], "left_semi")
    counts = exact.groupBy("lon", "lat").agg(F.count(F.lit(1)).alias("est_trips"))
    return counts.where(F.col("est_trips") >= F.lit(min_share * total)).select(
        "lon", "lat", F.col("est_trips").cast("bigint").alias("est_trips")
    )


def hours_quantiles(zoned: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per zone: n_trips, approximate median and 90th percentile of hours."""
    q = F.percentile_approx("hours", [0.5, 0.9], accuracy)
    return zoned.groupBy("zone").agg(F.count(F.lit(1)).alias("n_trips"), q.alias("q")).select(
        "zone", "n_trips", F.get("q", 0).alias("median_hours"), F.get("q", 1).alias("p90_hours")
    )


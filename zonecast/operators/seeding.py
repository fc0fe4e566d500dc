"""Well-spread k-means seeds.

Candidates are drawn in a few rounds: each round draws a few hundred points at
once, a point's chance growing with its trips and its squared distance from the
nearest candidate so far. The seeds are then drawn one by one from the
candidates, each weighted with the trips nearest to it. That takes a few passes
over the data, where drawing the seeds from all trips would take one pass each.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.storagelevel import StorageLevel

from zonecast.operators.kmeans import merged_partials

# Candidates a round draws for each seed wanted, and in all before the seeds are drawn from them.
DRAWN, WANTED = 2, 8
# Draws of seeds from the candidates, of which the tightest is taken.
TRIES = 20

Candidate = tuple[int, float, float]


def _squares(lat: np.ndarray, lon: np.ndarray, lats: np.ndarray, lons: np.ndarray) -> np.ndarray:
    return (lat[:, None] - lats) ** 2 + (lon[:, None] - lons) ** 2


def with_distance(points: DataFrame, seeds: list[Candidate]) -> DataFrame:
    """Add ``away``, the squared distance from the nearest seed."""
    lats, lons = np.array([s[1] for s in seeds]), np.array([s[2] for s in seeds])

    def add(batches):
        for batch in batches:
            lat, lon = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("lat", "lon"))
            parts = [_squares(lat[i : i + 4096], lon[i : i + 4096], lats, lons).min(axis=1) for i in range(0, len(lat), 4096)]
            away = pa.array(np.concatenate(parts) if parts else np.zeros(0))
            yield pa.RecordBatch.from_arrays([*batch.columns, away], [*batch.schema.names, "away"])

    return points.mapInArrow(add, T.StructType([*points.schema.fields, T.StructField("away", T.DoubleType())]))


def _candidates(points: DataFrame, k: int, seed: int, key: str) -> list[Candidate]:
    """At least ``WANTED * k`` different points, or all where there are fewer."""
    chance = lambda turn: (F.xxhash64(F.lit(seed), F.lit(turn), F.col(key)).bitwiseAND(F.lit((1 << 52) - 1))) / F.lit(float(1 << 52))
    rows = lambda df: [(int(r[key]), float(r["lat"]), float(r["lon"])) for r in df.select(key, "lat", "lon").collect()]
    found = rows(points.orderBy(-F.col("n") * chance(0), key).limit(1))
    turn = 0
    while found and len(found) < WANTED * k:
        turn += 1
        away = with_distance(points, found).where("away > 0").withColumn("pull", F.col("away") * F.col("n"))
        # Summed exactly, so that no order of rows changes a draw.
        total = away.agg(F.sum(F.col("pull").cast("decimal(38,12)"))).first()[0]
        if total is None:
            break
        if total == 0:
            found += rows(away.orderBy(key).limit(DRAWN * k))
            continue
        found += rows(away.where(chance(turn) < F.col("pull") * (DRAWN * k / float(total))))
    return sorted(found)


def spread_seeds(trips: DataFrame, k: int = 80, seed: int = 42, key: str = "trip_id") -> list[Candidate]:
    """(key, lat, lon) of ``k`` trips at different points, far from each other; one per point where there are fewer.

    The same trips and seed give the same draw, however the trips are stored.
    """
    points = trips.groupBy("lat", "lon").agg(F.count("*").alias("n"), F.min(key).alias(key)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        candidates = _candidates(points, k, seed, key)
    finally:
        points.unpersist()
    if len(candidates) <= k:
        return candidates
    nearest = {z: n for z, n, *_ in merged_partials(trips, [(i, c[1], c[2]) for i, c in enumerate(candidates)])}
    weights = np.array([nearest[i] for i in range(len(candidates))], float)
    lats, lons = np.array([c[1] for c in candidates]), np.array([c[2] for c in candidates])
    between = _squares(lats, lons, lats, lons)
    rng = np.random.default_rng(seed)
    best, least = [], np.inf
    for _ in range(TRIES):
        drawn = [int(rng.choice(len(candidates), p=weights / weights.sum()))]
        away = between[drawn[0]]
        while len(drawn) < k:
            # A candidate that no trip is nearest to still counts a little, so there are always enough.
            pull = away * (weights + 1e-9)
            drawn.append(int(rng.choice(len(candidates), p=pull / pull.sum())))
            away = np.minimum(away, between[drawn[-1]])
        if (left := float((away * weights).sum())) < least:
            best, least = drawn, left
    return [candidates[i] for i in best]

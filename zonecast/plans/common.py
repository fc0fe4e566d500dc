"""Shared steps of the jobs: reading the feed and building the zone model."""

from __future__ import annotations

from collections import deque
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.storagelevel import StorageLevel

from zonecast.operators import bayes, kmeans
from zonecast.operators.features import demand_features
from zonecast.sources.tables import read_table

K_ZONES = 80
ROUNDS = 30
ALPHA = 5.0

# Cached tables of a session, oldest first: two for each of the last few jobs.
MOST_KEPT = 8
_KEPT: dict[str, deque[DataFrame]] = {}


def kept(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Cache ``df`` in place of what the previous job of the session cached here.

    Jobs return lazy results that still read these tables, so a table is
    released when the fourth job after it begins; a result read later than that
    is computed from its source again.
    """
    session = _KEPT.setdefault(spark.sparkContext.applicationId, deque())
    while len(session) >= MOST_KEPT:
        session.popleft().unpersist()
    session.append(df.persist(StorageLevel.MEMORY_AND_DISK))
    return df


def usable_trips(spark: SparkSession, data_dir: str, table: str = "trip_records", keep: tuple[str, ...] = ()) -> DataFrame:
    """Demand features of the trip feed, one row per usable trip, cached.

    The deduplication's shuffle decides the partitions, whose size adaptive
    execution fits to the data.
    """
    return kept(spark, demand_features(read_table(spark, data_dir, table), keep=keep))


@dataclass
class ZoneModel:
    """Fitted zones plus the trips they label and the demand count cube."""

    trips: DataFrame
    fit: kmeans.KMeansFit
    zoned: DataFrame
    counts: DataFrame
    k: int

    @property
    def centroids(self) -> kmeans.Centroids:
        return self.fit.centroids


def build_zone_model(
    trips: DataFrame,
    k: int = K_ZONES,
    rounds: int = ROUNDS,
    seeds: kmeans.Centroids | None = None,
) -> ZoneModel:
    """Fit zones on ``trips`` (first-k seeds unless given), label them and count.

    With fewer trips than ``k`` there is one zone per trip.
    """
    if seeds is None:
        seeds = kmeans.first_k_seeds(trips, k)
    fit = kmeans.fit_kmeans(trips, seeds, rounds=rounds, count_final=False)
    # Zoned trips are one Arrow pass over the cached trips; only the count
    # cube (at most k x 84 rows) is cached, so the trips are held once.
    zoned = kmeans.assign_zones(trips, fit.centroids)
    cells = kmeans.assign_zones(trips.select("lat", "lon", "slot", "weekday"), fit.centroids)
    counts = kept(trips.sparkSession, bayes.demand_counts(cells))
    return ZoneModel(trips, fit, zoned, counts, len(seeds))


def zone_model(spark: SparkSession, data_dir: str, k: int = K_ZONES, rounds: int = ROUNDS) -> ZoneModel:
    """The demand zone model of a data folder's trip feed."""
    return build_zone_model(usable_trips(spark, data_dir), k=k, rounds=rounds)

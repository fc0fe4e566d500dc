"""Demand as it comes in: recent pickups per zone, and a demand model that grows with each delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from zonecast.functions import parse_trip_time
from zonecast.functions.time import epoch_seconds
from zonecast.operators import bayes, kmeans
from zonecast.operators.features import demand_features
from zonecast.plans.common import ALPHA, K_ZONES, ROUNDS, build_zone_model, kept
from zonecast.plans.demand import model_table, usable_requests
from zonecast.sources.stored import read_if_present
from zonecast.sources.tables import read_table

HOUR = 3600


def recent_counts(events: DataFrame, asked: DataFrame, seconds: int = HOUR) -> DataFrame:
    """``n_recent`` for every ``zone`` and ``at`` of ``asked``: the zone's events in the ``seconds`` before.

    ``at`` is in whole seconds. Events are counted per zone and second before they
    are shuffled, and meet the questions in stretches of time of one length, each
    with the one before it. A stretch thus has a few thousand rows at most, however
    busy it was.
    """
    stretch = F.floor(F.col("at") / seconds)
    counts = events.groupBy("zone", "at").agg(F.count("*").alias("n"))
    counts = counts.select("zone", "at", "n", F.explode(F.array(stretch, stretch + 1)).alias("stretch"), F.lit(False).alias("asked"))
    wanted = asked.select("zone", "at").distinct()
    wanted = wanted.select("zone", "at", F.lit(0).cast("long").alias("n"), stretch.alias("stretch"), F.lit(True).alias("asked"))
    before = Window.partitionBy("zone", "stretch").orderBy("at").rangeBetween(-seconds, -1)
    found = counts.union(wanted).withColumn("n_recent", F.coalesce(F.sum("n").over(before), F.lit(0)))
    return found.where("asked").select("zone", "at", "n_recent")


def recent_demand_for_requests(
    spark: SparkSession, data_dir: str, alpha: float = ALPHA, k: int = K_ZONES, rounds: int = ROUNDS, top_k: int = 3
) -> DataFrame:
    """How many trips each recommended zone of a request had in the hour before it was asked.

    Pickups have whole seconds, so a request counts as asked at the next whole one.
    """
    picked_up = epoch_seconds(parse_trip_time("lpep_pickup_datetime")).cast("long")
    records = read_table(spark, data_dir, "trip_records").withColumn("at", picked_up)
    m = build_zone_model(kept(spark, demand_features(records, keep=("at",))), k, rounds)
    top = bayes.top_zones(bayes.score_zones(m.counts, m.k, alpha), k=top_k)
    usable, _ = usable_requests(read_table(spark, data_dir, "demand_requests"), keep=("requested_at",))
    asked_at = F.ceil(epoch_seconds("requested_at")).cast("long")
    # At most top_k rows for each of the 84 slots and weekdays.
    asked = usable.join(F.broadcast(top), ["slot", "weekday"]).select(
        "request_id", F.col("rank").cast("int").alias("rank"), "zone", asked_at.alias("at")
    )
    found = asked.join(recent_counts(m.zoned.select("zone", "at"), asked), ["zone", "at"])
    return found.select("request_id", "rank", "zone", "n_recent")


MODEL = "zone long, feature string, value string, n long"


def add_delivery(delivery: DataFrame, centroids: kmeans.Centroids, path: str, version: int) -> DataFrame:
    """Count the new trips of a delivery into the demand model stored at ``path``, as its next ``version``.

    Only the delivery is counted. Trips that an earlier version brought are
    skipped: ids are stored per version, and only the range that the delivery
    spans is read again. Versions start at 1 and stay readable; writing one again
    replaces it, so a job that failed halfway can simply be repeated. Returns the
    new version.
    """
    spark = delivery.sparkSession
    trips = kept(spark, demand_features(delivery))
    low, high = trips.agg(F.min("trip_id"), F.max("trip_id")).first()
    for earlier in range(1, version) if low is not None else ():
        seen = spark.read.parquet(f"{path}/trips/version={earlier}").where(F.col("trip_id").between(low, high))
        trips = trips.join(seen, "trip_id", "left_anti")
    trips = kept(spark, trips)
    trips.select("trip_id").write.mode("overwrite").parquet(f"{path}/trips/version={version}")
    counts = model_table(bayes.demand_counts(kmeans.assign_zones(trips, centroids)), len(centroids))
    if version > 1:
        counts = counts.unionByName(spark.read.schema(MODEL).parquet(f"{path}/counts/version={version - 1}"))
    merged = counts.groupBy("zone", "feature", "value").agg(F.sum("n").alias("n"))
    merged.coalesce(1).write.mode("overwrite").parquet(f"{path}/counts/version={version}")
    return spark.read.schema(MODEL).parquet(f"{path}/counts/version={version}")


def model_versions(spark: SparkSession, path: str) -> DataFrame:
    """Every version of the demand model stored at ``path``: ``version``, ``zone``, ``feature``, ``value``, ``n``."""
    stored = read_if_present(spark, f"{path}/counts", f"{MODEL}, version int")
    found = spark.createDataFrame([], f"{MODEL}, version int") if stored is None else stored
    return found.select("version", "zone", "feature", "value", "n")

"""Demand jobs that follow the zones from week to week.

A model is fitted for every calendar week with trips; weeks are few whatever
the size of the feed. What a fit leaves (centroids, at most k x 84 counts and
scores) is small, so these tables are joined on their own.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from zonecast.functions.time import parse_trip_time
from zonecast.operators import bayes, kmeans
from zonecast.operators.features import demand_features
from zonecast.plans.common import ALPHA, K_ZONES, ROUNDS, kept
from zonecast.sources.tables import read_table


def _weekly_trips(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[date]]:
    """Usable trips with week_start, the Monday of their pickup week, and all such Mondays in order."""
    raw = read_table(spark, data_dir, "trip_records")
    week = F.trunc(parse_trip_time("lpep_pickup_datetime").cast("date"), "week")
    trips = kept(spark, demand_features(raw.withColumn("week_start", week), keep=("week_start",)))
    weeks = trips.groupBy("week_start").agg(F.count(F.lit(1)).alias("n")).orderBy("week_start").collect()
    return trips, [r["week_start"] for r in weeks]


def _fit(trips: DataFrame, k: int, rounds: int, alpha: float) -> tuple[kmeans.Centroids, DataFrame, DataFrame]:
    """Centroids, demand counts and zone scores of a model fitted on ``trips`` alone."""
    fit = kmeans.fit_kmeans(trips, kmeans.first_k_seeds(trips, k), rounds=rounds, count_final=False)
    cells = trips.select("lat", "lon", "slot", "weekday")
    cube = bayes.demand_counts(kmeans.assign_zones(cells, fit.centroids))
    counts = trips.sparkSession.createDataFrame(cube.collect(), cube.schema)
    return fit.centroids, counts, bayes.score_zones(counts, len(fit.centroids), alpha)


def demand_shift_by_week(
    spark: SparkSession, data_dir: str, k: int = K_ZONES, rounds: int = ROUNDS, alpha: float = ALPHA
) -> DataFrame:
    """The best zone of each slot and weekday by week, to see whether demand drifts.

    Zone numbers of different weeks are unrelated; shift is the distance in
    degrees between the zone's centroid and that of the week before, null
    where that week had no such trips.
    """
    trips, weeks = _weekly_trips(spark, data_dir)
    rows = []
    for week in weeks:
        centroids, counts, scores = _fit(trips.where(F.col("week_start") == F.lit(week)), k, rounds, alpha)
        place = {z: (lat, lon) for z, lat, lon in centroids}
        totals = counts.groupBy("slot", "weekday").agg(F.sum("n").alias("n_trips"))
        best = bayes.top_zones(scores, k=1).join(totals, ["slot", "weekday"]).collect()
        rows += [(week, r["slot"], r["weekday"], r["n_trips"], r["zone"], r["score"], *place[r["zone"]]) for r in best]
    schema = "week_start date, slot int, weekday string, n_trips bigint, zone bigint, score double, lat double, lon double"
    found = spark.createDataFrame(rows, schema)
    cell = Window.partitionBy("slot", "weekday").orderBy("week_start")
    before = lambda c: F.lag(c).over(cell)
    distance = F.round(F.sqrt(F.pow(F.col("lat") - before("lat"), 2) + F.pow(F.col("lon") - before("lon"), 2)), 6)
    return found.withColumn("shift", F.when(before("week_start") == F.date_sub("week_start", 7), distance))


def demand_weekly_backtest(
    spark: SparkSession, data_dir: str, k: int = K_ZONES, rounds: int = ROUNDS, alpha: float = ALPHA
) -> DataFrame:
    """Would the zones recommended from all earlier weeks have caught a week's pickups?

    hit1_pct and hit3_pct are the shares of trips in the first and the first
    three ranked zones of their slot and weekday; baseline3_pct that of always
    naming the three zones with most earlier trips.
    """
    trips, weeks = _weekly_trips(spark, data_dir)
    rows = []
    for week in weeks[1:]:
        centroids, counts, scores = _fit(trips.where(F.col("week_start") < F.lit(week)), k, rounds, alpha)
        ranks = bayes.top_zones(scores, k=3).select("slot", "weekday", "zone", "rank")
        busiest = counts.groupBy("zone").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "zone").limit(3)
        named = [r["zone"] for r in busiest.collect()]
        # With fewer than three busy zones, the lowest zones without trips follow.
        named += [z for z, _, _ in centroids if z not in named][: 3 - len(named)]
        new = trips.where(F.col("week_start") == F.lit(week)).select("lat", "lon", "slot", "weekday")
        caught = bayes.demand_counts(kmeans.assign_zones(new, centroids)).join(F.broadcast(ranks), ["slot", "weekday", "zone"], "left")
        share = lambda hit: F.lit(100.0) * F.sum(F.when(hit, F.col("n")).otherwise(0)) / F.sum("n")
        row = caught.agg(
            F.sum("n").alias("n"), share(F.col("rank") <= 1).alias("h1"), share(F.col("rank") <= 3).alias("h3"), share(F.col("zone").isin(named)).alias("b3")
        ).first()
        n_train = counts.agg(F.sum("n")).first()[0]
        rows.append((week, n_train, row["n"], row["h1"], row["h3"], row["b3"]))
    schema = "week_start date, n_train bigint, n_trips bigint, hit1_pct double, hit3_pct double, baseline3_pct double"
    return spark.createDataFrame(rows, schema)
